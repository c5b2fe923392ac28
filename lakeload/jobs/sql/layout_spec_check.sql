-- Items of the column-naming fields that name no registered column.
WITH items AS (
  SELECT table_id, f.field, trim(i.item) AS column_name
  FROM table_metadata,
       (VALUES ('primary_key_columns'), ('watermark_column'), ('partition_column'),
               ('optimize_zorder_by'), ('repartition_columns')) f(field),
       unnest(string_split(CASE f.field
                WHEN 'primary_key_columns' THEN primary_key_columns
                WHEN 'watermark_column' THEN watermark_column
                WHEN 'partition_column' THEN partition_column
                WHEN 'optimize_zorder_by' THEN optimize_zorder_by
                ELSE repartition_columns END, ',')) i(item)
)
SELECT DISTINCT i.table_id, i.field, i.column_name FROM items i
WHERE i.column_name <> ''
  AND NOT EXISTS (SELECT 1 FROM column_metadata c
                  WHERE c.table_id = i.table_id AND lower(c.column_name) = lower(i.column_name))
