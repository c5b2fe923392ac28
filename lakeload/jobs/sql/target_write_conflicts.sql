-- Target names and declared paths that several active source tables would write.
WITH active AS (
  SELECT (coalesce('=' || connection_id, ''), coalesce('=' || source_schema, ''), coalesce('=' || table_name, '')) AS source,
         table_id, regexp_replace(target_path, '/+$', '') AS path,
         lower(CASE WHEN target_db IS NULL OR target_db = '' THEN target_table_name
                    ELSE target_db || '.' || target_table_name END) AS name
  FROM table_metadata
  WHERE active_flag IS DISTINCT FROM 'N'
),
uses AS (
  SELECT 'name' AS kind, name AS target, source, table_id FROM active WHERE name <> ''
  UNION ALL
  SELECT 'path', d.path, a.source, a.table_id
  FROM (SELECT DISTINCT path FROM active WHERE path <> '') d
  JOIN active a ON a.path = d.path OR starts_with(a.path, d.path || '/')
)
SELECT kind, target, count(DISTINCT source) AS n_tables,
       list_sort(list(DISTINCT table_id) FILTER (WHERE table_id IS NOT NULL)) AS table_ids
FROM uses
GROUP BY kind, target
HAVING count(DISTINCT source) > 1
