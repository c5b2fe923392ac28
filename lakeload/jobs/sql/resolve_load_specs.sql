-- Dialect, URL, qualified source and target names of every distinct table row.
WITH c AS (SELECT *, lower(trim(type)) AS d FROM connection_metadata),
u AS (
  SELECT connection_id, d AS dialect, schema,
    CASE
      WHEN d = 'oracle' THEN 'jdbc:oracle:thin:@' || host || ':' || port || '/' || database
      WHEN d = 'sqlserver' THEN 'jdbc:sqlserver://' || host || ':' || port || ';databaseName=' || database
      WHEN d IN ('postgresql', 'mysql', 'mariadb', 'redshift', 'db2')
        THEN 'jdbc:' || d || '://' || host || ':' || port || '/' || database
      WHEN d = 'snowflake' THEN 'jdbc:snowflake://' || host || '/?db=' || database || '&schema=' || schema
      WHEN d = 'bigquery' THEN 'jdbc:bigquery://https://www.googleapis.com/bigquery/v2:443;ProjectId=' || database || ';'
      WHEN d = 'hana' THEN 'jdbc:sap://' || host || ':' || port
    END AS url
  FROM c
),
e AS (
  SELECT connection_id,
         CASE WHEN count(*) = 1 THEN min(dialect) END AS dialect,
         CASE WHEN count(*) = 1 THEN min(url) END AS url,
         CASE WHEN count(schema) = count(*) AND min(schema) = max(schema) THEN min(schema) END AS cschema
  FROM u GROUP BY connection_id
),
t AS (SELECT DISTINCT * FROM table_metadata)
SELECT t.table_id, t.connection_id, e.dialect, e.url,
  CASE WHEN t.table_name IS NULL THEN NULL
       WHEN coalesce(nullif(t.source_schema, ''), e.cschema) IS NULL
         OR coalesce(nullif(t.source_schema, ''), e.cschema) = '' THEN NULL
       ELSE coalesce(nullif(t.source_schema, ''), e.cschema) || '.' || t.table_name END AS source_name,
  CASE WHEN t.target_db IS NULL OR t.target_db = '' THEN t.target_table_name
       ELSE t.target_db || '.' || t.target_table_name END AS target_name
FROM t LEFT JOIN e USING (connection_id)
