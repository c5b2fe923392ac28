-- NULLs in the declared non-nullable columns of the two extracts.
SELECT 'src_employees' AS source_table, 'EMPLOYEE_ID' AS column_name,
       count(*) FILTER (WHERE EMPLOYEE_ID IS NULL) AS null_rows FROM src_employees
UNION ALL
SELECT 'src_employees', 'HIRE_DATE', count(*) FILTER (WHERE HIRE_DATE IS NULL) FROM src_employees
UNION ALL
SELECT 'src_transactions', 'LineNo', count(*) FILTER (WHERE LineNo IS NULL) FROM src_transactions
UNION ALL
SELECT 'src_transactions', 'TxnID', count(*) FILTER (WHERE TxnID IS NULL) FROM src_transactions
