-- Table rows discovery adds for connection hr_oracle (new, non-colliding ids).
WITH c AS (SELECT DISTINCT connection_id, schema_name, table_name,
                  connection_id || '_' || table_name AS table_id
           FROM source_columns WHERE connection_id = 'hr_oracle'),
n AS (SELECT table_id FROM c GROUP BY table_id HAVING count(DISTINCT schema_name) = 1)
SELECT c.table_id, c.connection_id, c.table_name, 'stg_' || c.table_name AS target_table_name,
       'full' AS table_type, NULL::VARCHAR AS primary_key_columns, NULL::VARCHAR AS watermark_column,
       NULL::VARCHAR AS partition_column, '/mnt/datalake/stg_' || c.table_name AS target_path,
       'daily' AS load_frequency, 'Y' AS active_flag, 'Auto-populated' AS comments,
       NULL::VARCHAR AS optimize_zorder_by, NULL::VARCHAR AS repartition_columns,
       NULL::INTEGER AS num_output_files, 'overwrite' AS write_mode, false AS cache_intermediate,
       'bronze_hr' AS target_db, c.schema_name AS source_schema
FROM c JOIN n USING (table_id)
WHERE c.table_id NOT IN (SELECT table_id FROM table_metadata)
