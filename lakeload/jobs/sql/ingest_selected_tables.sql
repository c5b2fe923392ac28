-- Load report of the two registered extracts: the transactions merge upserts one row per
-- key stamped past the target's mark; the employees full load writes every extract row.
WITH mark AS (SELECT max(modified_at) AS m FROM dw_transactions),
batch AS (SELECT TxnID, LastModified FROM src_transactions, mark
          WHERE mark.m IS NULL OR LastModified > mark.m),
t AS (SELECT DISTINCT table_id,
             CASE WHEN target_db IS NULL OR target_db = '' THEN target_table_name
                  ELSE target_db || '.' || target_table_name END AS target_name
      FROM table_metadata
      WHERE table_id IN ('pos_mssql_src_transactions', 'hr_oracle_SRC_EMPLOYEES'))
SELECT t.table_id, t.target_name, 'upsert_new' AS mode, 'loaded' AS status,
       (SELECT count(DISTINCT TxnID) FROM batch) AS rows_written,
       (SELECT coalesce(max(LastModified), (SELECT m FROM mark)) FROM batch) AS watermark
FROM t WHERE t.table_id = 'pos_mssql_src_transactions'
UNION ALL
SELECT t.table_id, t.target_name, 'replace', 'loaded', (SELECT count(*) FROM src_employees),
       CAST(NULL AS TIMESTAMPTZ)
FROM t WHERE t.table_id = 'hr_oracle_SRC_EMPLOYEES'
