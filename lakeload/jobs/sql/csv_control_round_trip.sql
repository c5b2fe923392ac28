-- The table control table as stored: what a CSV store must give back.
SELECT table_id, connection_id, table_name, target_table_name, table_type, primary_key_columns,
       watermark_column, partition_column, target_path, load_frequency, active_flag, comments,
       optimize_zorder_by, repartition_columns, num_output_files, write_mode, cache_intermediate,
       target_db, source_schema
FROM table_metadata
