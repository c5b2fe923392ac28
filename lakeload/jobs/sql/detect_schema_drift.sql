-- Added, dropped and retyped columns and vanished tables, per distinct control row.
WITH t AS (SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT table_id, connection_id, table_name, source_schema FROM table_metadata)),
cat AS (SELECT DISTINCT t.n, t.table_id, s.column_name, s.data_type AS new_type
        FROM t JOIN source_columns s ON s.connection_id = t.connection_id
          AND s.schema_name = t.source_schema AND s.table_name = t.table_name),
reg AS (SELECT DISTINCT t.n, c.table_id, c.column_name, c.data_type AS old_type FROM column_metadata c JOIN t ON c.table_id = t.table_id
        WHERE t.n IN (SELECT n FROM cat)),
d AS (
  SELECT coalesce(r.table_id, k.table_id) AS table_id, coalesce(r.column_name, k.column_name) AS column_name,
    CASE WHEN r.n IS NULL THEN 'added'
         WHEN k.n IS NULL THEN 'dropped'
         WHEN upper(trim(r.old_type)) IS DISTINCT FROM upper(trim(k.new_type)) THEN 'retyped' END AS change,
    r.old_type, k.new_type
  FROM reg r FULL OUTER JOIN cat k ON r.n = k.n AND r.column_name = k.column_name
)
SELECT table_id, column_name, change, min(old_type) AS old_type, min(new_type) AS new_type FROM d
WHERE change IS NOT NULL
GROUP BY table_id, column_name, change
UNION ALL
SELECT DISTINCT table_id, NULL, 'table_gone', NULL, NULL FROM t WHERE n NOT IN (SELECT n FROM cat)
