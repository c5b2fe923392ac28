-- Drift between registered columns and the source catalog, as column control rows.
WITH dialects AS (
  SELECT connection_id, CASE WHEN count(DISTINCT lower(trim(type))) = 1 THEN min(lower(trim(type))) END AS dialect
  FROM connection_metadata GROUP BY connection_id
), t AS (SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT table_id, connection_id, table_name, source_schema FROM table_metadata)),
typed AS (
  SELECT s.*, upper(trim(regexp_replace(data_type, '\(.*\)', ''))) AS bare, dialect
  FROM source_columns s LEFT JOIN dialects USING (connection_id)
), cat AS (
  SELECT DISTINCT t.n, t.table_id, k.column_name, k.data_type,
    CASE WHEN bare IN ('NUMBER', 'DECIMAL', 'NUMERIC') AND numeric_precision BETWEEN 1 AND 38 AND numeric_scale IS NOT NULL
           THEN 'decimal(' || numeric_precision || ',' || numeric_scale || ')'
         WHEN bare IN ('NUMBER', 'BIGINT', 'BIGSERIAL') THEN 'bigint'
         WHEN bare IN ('DECIMAL', 'NUMERIC', 'FLOAT', 'FLOAT64', 'DOUBLE', 'DOUBLE PRECISION') THEN 'double'
         WHEN bare IN ('INT', 'INTEGER', 'SERIAL', 'MEDIUMINT') THEN 'int'
         WHEN bare = 'SMALLINT' THEN 'smallint' WHEN bare = 'TINYINT' THEN 'tinyint'
         WHEN bare IN ('BOOLEAN', 'BIT') THEN 'boolean' WHEN bare IN ('TIMESTAMP', 'DATETIME') THEN 'timestamp'
         WHEN bare = 'TIMESTAMP_NTZ' THEN 'timestamp_ntz'
         WHEN bare = 'DATE' THEN CASE WHEN dialect = 'oracle' THEN 'timestamp' ELSE 'date' END
         ELSE 'string' END AS target_type,
    coalesce(upper(trim(is_nullable)) IN ('YES', 'Y', 'NULL', '1', 'TRUE'), false) AS nullable, ordinal_position
  FROM t JOIN typed k ON k.connection_id = t.connection_id AND k.schema_name = t.source_schema AND k.table_name = t.table_name
), reg AS (SELECT DISTINCT t.n, c.* FROM column_metadata c JOIN t USING (table_id))
SELECT 'added' AS change, table_id, column_name, data_type, target_type, column_name AS target_column_name, nullable, 'N' AS is_primary_key, ordinal_position
FROM cat WHERE NOT EXISTS (SELECT 1 FROM reg WHERE reg.n = cat.n AND reg.column_name = cat.column_name)
UNION
SELECT 'dropped', table_id, column_name, data_type, target_type, target_column_name, nullable, is_primary_key, ordinal_position
FROM reg WHERE n IN (SELECT n FROM cat) AND NOT EXISTS (SELECT 1 FROM cat WHERE reg.n = cat.n AND reg.column_name = cat.column_name)
UNION
SELECT 'retyped', reg.table_id, reg.column_name, cat.data_type, reg.target_type, reg.target_column_name, reg.nullable, reg.is_primary_key, reg.ordinal_position
FROM reg JOIN cat ON reg.n = cat.n AND reg.column_name = cat.column_name
WHERE NOT coalesce(upper(trim(reg.data_type)) = upper(trim(cat.data_type)), false)
UNION
SELECT 'table_gone', table_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM t WHERE n NOT IN (SELECT n FROM cat)
