-- What the checks of both loads find, and what readers see afterwards.
WITH mark AS (SELECT max(modified_at) AS m FROM dw_transactions),
batch AS (
  SELECT TxnID AS txn_id, LineNo AS line_no, StoreCode AS store_code, RegionID AS region_id,
         CustomerRef AS customer_ref, Amount AS amount, CurrencyCode AS currency_code,
         TxnDate AS txn_date, LastModified AS modified_at, Status AS status,
         Channel AS channel, Note AS note
  FROM src_transactions, mark
  WHERE mark.m IS NULL OR LastModified > mark.m
),
kept AS (
  SELECT * FROM batch
  QUALIFY row_number() OVER (
    PARTITION BY txn_id
    ORDER BY modified_at DESC NULLS LAST, line_no DESC NULLS LAST, store_code DESC NULLS LAST,
             region_id DESC NULLS LAST, customer_ref DESC NULLS LAST, amount DESC NULLS LAST,
             currency_code DESC NULLS LAST, txn_date DESC NULLS LAST, status DESC NULLS LAST,
             channel DESC NULLS LAST, note DESC NULLS LAST) = 1
),
merged AS (
  SELECT * FROM dw_transactions t WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.txn_id = t.txn_id)
  UNION ALL SELECT * FROM kept
), required AS (
  SELECT DISTINCT table_id, column_name FROM column_metadata
  WHERE table_id IN ('pos_mssql_src_transactions', 'hr_oracle_SRC_EMPLOYEES') AND nullable = false
), n AS (SELECT table_id, list(column_name) AS c FROM required GROUP BY table_id),
found AS (
  SELECT 'pos_mssql_src_transactions' AS table_id, 'null_values' AS check_name, (
    SELECT count(*) FROM merged, n WHERE n.table_id = 'pos_mssql_src_transactions' AND (
      list_contains(c, 'TxnID') AND txn_id IS NULL OR list_contains(c, 'LineNo') AND line_no IS NULL OR list_contains(c, 'StoreCode') AND store_code IS NULL
      OR list_contains(c, 'RegionID') AND region_id IS NULL OR list_contains(c, 'CustomerRef') AND customer_ref IS NULL OR list_contains(c, 'Amount') AND amount IS NULL
      OR list_contains(c, 'CurrencyCode') AND currency_code IS NULL OR list_contains(c, 'TxnDate') AND txn_date IS NULL OR list_contains(c, 'LastModified') AND modified_at IS NULL
      OR list_contains(c, 'Status') AND status IS NULL OR list_contains(c, 'Channel') AND channel IS NULL OR list_contains(c, 'Note') AND note IS NULL)) AS violations
  UNION ALL SELECT 'pos_mssql_src_transactions', 'repeated_keys', (SELECT count(*) FROM (SELECT txn_id FROM merged GROUP BY txn_id HAVING count(*) > 1))
  UNION ALL SELECT 'pos_mssql_src_transactions', 'missing_keys', (SELECT count(DISTINCT txn_id) FROM batch WHERE txn_id NOT IN (SELECT txn_id FROM merged))
  UNION ALL SELECT 'hr_oracle_SRC_EMPLOYEES', 'null_values', (
    SELECT count(*) FROM src_employees, n WHERE n.table_id = 'hr_oracle_SRC_EMPLOYEES' AND (
      list_contains(c, 'EMPLOYEE_ID') AND EMPLOYEE_ID IS NULL OR list_contains(c, 'FIRST_NAME') AND FIRST_NAME IS NULL OR list_contains(c, 'LAST_NAME') AND LAST_NAME IS NULL
      OR list_contains(c, 'EMAIL') AND EMAIL IS NULL OR list_contains(c, 'PHONE') AND PHONE IS NULL OR list_contains(c, 'HIRE_DATE') AND HIRE_DATE IS NULL
      OR list_contains(c, 'DEPARTMENT_ID') AND DEPARTMENT_ID IS NULL OR list_contains(c, 'JOB_CODE') AND JOB_CODE IS NULL OR list_contains(c, 'SALARY') AND SALARY IS NULL
      OR list_contains(c, 'MANAGER_ID') AND MANAGER_ID IS NULL OR list_contains(c, 'STATUS_FLAG') AND STATUS_FLAG IS NULL OR list_contains(c, 'LAST_UPDATED') AND LAST_UPDATED IS NULL))
  UNION ALL SELECT 'hr_oracle_SRC_EMPLOYEES', 'repeated_keys', (SELECT count(*) FROM (SELECT EMPLOYEE_ID FROM src_employees GROUP BY EMPLOYEE_ID HAVING count(*) > 1))
  UNION ALL SELECT 'hr_oracle_SRC_EMPLOYEES', 'missing_keys', 0
), passed AS (SELECT table_id, sum(violations) = 0 AS published FROM found GROUP BY table_id)
SELECT table_id, check_name, violations::BIGINT AS violations, published,
  CASE WHEN table_id LIKE 'pos%' THEN (SELECT CASE WHEN published THEN (SELECT count(*) FROM merged) ELSE (SELECT count(*) FROM dw_transactions) END)
       WHEN published THEN (SELECT count(*) FROM src_employees) ELSE 0 END AS visible_rows
FROM found JOIN passed USING (table_id)
