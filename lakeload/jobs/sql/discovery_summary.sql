-- Tables and columns per source schema.
SELECT connection_id, schema_name, count(DISTINCT table_name) AS n_tables, count(*) AS n_columns
FROM source_columns GROUP BY connection_id, schema_name
