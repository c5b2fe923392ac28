-- The whole HR extract, renamed as declared; other columns keep their names.
SELECT EMPLOYEE_ID AS employee_id, FIRST_NAME, LAST_NAME, EMAIL AS email, PHONE,
       HIRE_DATE AS hired_at, DEPARTMENT_ID AS dept_id, JOB_CODE, SALARY AS salary,
       MANAGER_ID AS manager_id, STATUS_FLAG, LAST_UPDATED AS updated_at
FROM src_employees
