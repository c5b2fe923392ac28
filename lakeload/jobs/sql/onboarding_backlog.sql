-- Known source tables not registered for ingestion.
SELECT DISTINCT c.connection_id, c.schema_name, c.table_name FROM source_catalog c
WHERE NOT EXISTS (SELECT 1 FROM table_metadata t
                  WHERE t.connection_id = c.connection_id AND t.table_name = c.table_name
                    AND t.source_schema = c.schema_name)
