-- Tables of schema OPS'ARCH (upper-cased for oracle) of connection ops_oracle.
SELECT DISTINCT table_name FROM source_columns
WHERE connection_id = 'ops_oracle' AND schema_name = 'OPS''ARCH'
