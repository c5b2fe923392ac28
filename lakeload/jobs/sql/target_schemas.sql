-- Ordered target schema of every table with column rows.
WITH r AS (SELECT DISTINCT * FROM column_metadata),
c AS (
  SELECT table_id, ordinal_position,
         CASE WHEN target_column_name IS NULL OR trim(target_column_name) = '' THEN column_name
              ELSE trim(target_column_name) END AS fname,
         CASE WHEN target_type IS NULL OR trim(target_type) = '' THEN 'string'
              ELSE trim(target_type) END AS ftype,
         coalesce(nullable, true) AS fnull
  FROM r
)
SELECT table_id,
  list(fname ORDER BY ordinal_position NULLS LAST, fname, ftype, fnull) AS columns,
  list(ftype ORDER BY ordinal_position NULLS LAST, fname, ftype, fnull) AS types,
  coalesce(list(fname ORDER BY ordinal_position NULLS LAST, fname, ftype, fnull) FILTER (WHERE NOT fnull), []) AS not_null,
  CAST(count(*) AS INTEGER) AS n_columns
FROM c GROUP BY table_id
