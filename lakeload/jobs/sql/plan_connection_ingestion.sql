-- How an ingestion run loads each active table of connection pos_mssql.
WITH t AS (SELECT DISTINCT * FROM table_metadata
           WHERE connection_id = 'pos_mssql' AND active_flag IS DISTINCT FROM 'N'),
n AS (SELECT table_id, count(*) AS n FROM t GROUP BY table_id),
m AS (
  SELECT t.*, n.n,
    CASE
      WHEN table_type = 'full' AND (write_mode IS NULL OR write_mode = 'overwrite') THEN 'replace'
      WHEN table_type = 'full' AND write_mode = 'merge' THEN 'upsert'
      WHEN table_type = 'incremental' AND (write_mode IS NULL OR write_mode IN ('append', 'overwrite')) THEN 'append'
      WHEN table_type = 'incremental' AND write_mode = 'merge' THEN 'upsert_new'
    END AS m
  FROM t JOIN n USING (table_id)
),
s AS (
  SELECT *,
    CASE
      WHEN table_type IS NULL OR table_type NOT IN ('full', 'incremental') THEN 'skipped'
      WHEN m IS NULL THEN 'failed'
      WHEN table_type = 'incremental' AND (watermark_column IS NULL OR trim(watermark_column) = '') THEN 'failed'
      WHEN write_mode = 'merge' AND (primary_key_columns IS NULL OR trim(primary_key_columns) = '') THEN 'failed'
      WHEN n > 1 THEN 'failed'
      ELSE 'planned'
    END AS status
  FROM m
)
SELECT table_id, table_type, write_mode, CASE WHEN status = 'planned' THEN m END AS mode, status
FROM s
