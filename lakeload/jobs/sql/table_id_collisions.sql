-- Table ids that tables of several schemas would share.
WITH c AS (SELECT DISTINCT connection_id, schema_name, table_name,
                  connection_id || '_' || table_name AS table_id FROM source_columns)
SELECT table_id, count(DISTINCT schema_name) AS n_schemas,
       list_sort(list(DISTINCT schema_name)) AS schemas
FROM c GROUP BY table_id HAVING count(DISTINCT schema_name) > 1
