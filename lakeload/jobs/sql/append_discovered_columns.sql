-- Column control table after appending the new discovered rows of hr_oracle.
WITH d AS (
  SELECT connection_id,
         CASE WHEN count(DISTINCT lower(trim(type))) = 1 THEN min(lower(trim(type))) END AS dialect
  FROM connection_metadata GROUP BY connection_id
),
s AS (
  SELECT c.*, d.dialect, upper(trim(regexp_replace(c.data_type, '\(.*\)', ''))) AS t
  FROM source_columns c LEFT JOIN d USING (connection_id)
  WHERE c.connection_id = 'hr_oracle'
),
b AS (
  SELECT DISTINCT connection_id || '_' || table_name AS table_id, column_name, data_type,
    CASE
      WHEN t IN ('NUMBER', 'DECIMAL', 'NUMERIC') AND numeric_precision BETWEEN 1 AND 38
           AND numeric_scale IS NOT NULL
        THEN 'decimal(' || numeric_precision || ',' || numeric_scale || ')'
      WHEN t IN ('NUMBER', 'BIGINT', 'BIGSERIAL') THEN 'bigint'
      WHEN t IN ('DECIMAL', 'NUMERIC', 'FLOAT', 'FLOAT64', 'DOUBLE', 'DOUBLE PRECISION') THEN 'double'
      WHEN t IN ('INT', 'INTEGER', 'SERIAL', 'MEDIUMINT') THEN 'int'
      WHEN t = 'SMALLINT' THEN 'smallint'
      WHEN t = 'TINYINT' THEN 'tinyint'
      WHEN t IN ('BOOLEAN', 'BIT') THEN 'boolean'
      WHEN t IN ('TIMESTAMP', 'DATETIME') THEN 'timestamp'
      WHEN t = 'TIMESTAMP_NTZ' THEN 'timestamp_ntz'
      WHEN t = 'DATE' THEN CASE WHEN dialect = 'oracle' THEN 'timestamp' ELSE 'date' END
      ELSE 'string'
    END AS target_type,
    column_name AS target_column_name,
    coalesce(upper(trim(is_nullable)) IN ('YES', 'Y', 'NULL', '1', 'TRUE'), false) AS nullable,
    'N' AS is_primary_key, ordinal_position
  FROM s
)
SELECT * FROM column_metadata
UNION ALL
SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM column_metadata c
                                  WHERE c.table_id = b.table_id AND c.column_name = b.column_name)
