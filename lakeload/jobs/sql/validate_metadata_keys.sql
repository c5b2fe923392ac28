-- Rule and object of every fault in the control tables (details are free text).
WITH f AS (
  SELECT 'duplicate_connection' AS rule, connection_id AS object_key FROM connection_metadata
  GROUP BY connection_id HAVING count(*) > 1
  UNION ALL
  SELECT 'unknown_dialect', connection_id FROM connection_metadata
  WHERE NOT coalesce(lower(trim(type)) IN ('oracle', 'sqlserver', 'postgresql', 'mysql', 'mariadb',
                     'snowflake', 'bigquery', 'redshift', 'db2', 'hana'), false)
  UNION ALL
  SELECT 'duplicate_table', table_id FROM table_metadata GROUP BY table_id HAVING count(*) > 1
  UNION ALL
  SELECT 'orphan_table', table_id FROM table_metadata t
  WHERE NOT EXISTS (SELECT 1 FROM connection_metadata c WHERE c.connection_id = t.connection_id)
  UNION ALL
  SELECT 'missing_target_name', table_id FROM table_metadata
  WHERE target_table_name IS NULL OR trim(target_table_name) = ''
  UNION ALL
  SELECT 'unknown_load_type', table_id FROM table_metadata
  WHERE NOT coalesce(table_type IN ('full', 'incremental'), false)
  UNION ALL
  SELECT 'incremental_no_watermark', table_id FROM table_metadata
  WHERE table_type = 'incremental' AND (watermark_column IS NULL OR trim(watermark_column) = '')
  UNION ALL
  SELECT 'merge_no_key', table_id FROM table_metadata
  WHERE write_mode = 'merge' AND (primary_key_columns IS NULL OR trim(primary_key_columns) = '')
  UNION ALL
  SELECT 'no_columns', table_id FROM table_metadata t
  WHERE NOT EXISTS (SELECT 1 FROM column_metadata c WHERE c.table_id = t.table_id)
  UNION ALL
  SELECT 'orphan_columns', table_id FROM column_metadata c
  WHERE NOT EXISTS (SELECT 1 FROM table_metadata t WHERE t.table_id = c.table_id)
  UNION ALL
  SELECT 'colliding_columns', table_id FROM (
    SELECT DISTINCT table_id, column_name,
      lower(CASE WHEN target_column_name IS NULL OR trim(target_column_name) = '' THEN column_name
                 ELSE trim(target_column_name) END) AS fin
    FROM column_metadata) GROUP BY table_id, fin HAVING count(DISTINCT column_name) >= 2
  UNION ALL
  SELECT 'schedule_no_cron', schedule_id FROM ingestion_schedule
  WHERE cron_expression IS NULL OR trim(cron_expression) = ''
)
SELECT DISTINCT rule, object_key FROM f
