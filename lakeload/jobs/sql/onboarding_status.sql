-- Recomputed onboarded flag of every catalog row.
SELECT c.catalog_id, c.connection_id, c.schema_name, c.table_name,
  CASE WHEN EXISTS (SELECT 1 FROM table_metadata t
                    WHERE t.connection_id = c.connection_id AND t.table_name = c.table_name
                      AND t.source_schema = c.schema_name) THEN 'Y' ELSE 'N' END AS onboarded_flag
FROM source_catalog c
