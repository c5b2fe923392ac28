-- Quoted names, split key, mark column and number of parallel reads of each table.
WITH conn AS (
  SELECT connection_id, min(lower(trim(type))) AS dialect, min(schema) AS schema, min(options) AS options
  FROM connection_metadata GROUP BY connection_id HAVING count(*) = 1
), usable AS (
  SELECT *, CASE WHEN dialect IN ('mysql', 'mariadb', 'bigquery') THEN '`' ELSE '"' END AS q,
    CASE WHEN json_valid(options) THEN try_cast(regexp_extract(options, '(?i)"numPartitions"\s*:\s*"?([0-9]+)"?\s*[,}]', 1) AS INT) END AS wanted
  FROM conn
  WHERE dialect IN ('oracle', 'sqlserver', 'postgresql', 'mysql', 'mariadb', 'snowflake', 'bigquery', 'redshift', 'db2', 'hana')
), named AS (
  SELECT table_id, lower(column_name) AS name, min(column_name) AS col,
    bool_and(coalesce(upper(trim(regexp_replace(data_type, '\(.*\)', ''))) IN
      ('NUMBER', 'BIGINT', 'BIGSERIAL', 'INT', 'INTEGER', 'SERIAL', 'MEDIUMINT', 'SMALLINT', 'TINYINT'), false)) AS whole
  FROM column_metadata GROUP BY ALL HAVING count(DISTINCT column_name) = 1
), t AS (
  SELECT DISTINCT m.*, q, wanted, coalesce(nullif(source_schema, ''), nullif(schema, '')) AS s
  FROM table_metadata m JOIN usable USING (connection_id) WHERE table_name IS NOT NULL
), found AS (
  SELECT t.*, CASE WHEN k.whole THEN q || replace(k.col, q, q || q) || q END AS split_column,
    CASE WHEN table_type = 'incremental' THEN q || replace(w.col, q, q || q) || q END AS mark_column
  FROM t LEFT JOIN named k ON k.table_id = t.table_id AND k.name = lower(trim(t.primary_key_columns))
         LEFT JOIN named w ON w.table_id = t.table_id AND w.name = lower(trim(t.watermark_column))
)
SELECT table_id, coalesce(q || replace(s, q, q || q) || q || '.', '') || q || replace(table_name, q, q || q) || q AS source_table,
  split_column, mark_column,
  CASE WHEN split_column IS NULL THEN 1 WHEN wanted > 0 THEN wanted ELSE 8 END AS num_splits
FROM found
