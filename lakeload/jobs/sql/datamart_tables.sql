-- Target tables of each datamart.
SELECT DISTINCT m.datamart_id, m.table_id,
  CASE WHEN t.target_db IS NULL OR t.target_db = '' THEN t.target_table_name
       ELSE t.target_db || '.' || t.target_table_name END AS target_name
FROM table_datamart_mapping m
JOIN table_metadata t ON t.table_id = m.table_id
WHERE m.datamart_id IN (SELECT datamart_id FROM datamart_metadata)
