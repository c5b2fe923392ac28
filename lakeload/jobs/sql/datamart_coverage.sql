-- Registered, unknown and switched-off tables per datamart.
WITH st AS (SELECT table_id, bool_and(coalesce(active_flag = 'N', false)) AS all_off
            FROM table_metadata GROUP BY table_id),
p AS (SELECT DISTINCT m.datamart_id, m.table_id, st.all_off, st.table_id IS NOT NULL AS present
      FROM table_datamart_mapping m LEFT JOIN st ON st.table_id = m.table_id),
marts AS (SELECT DISTINCT datamart_id FROM datamart_metadata)
SELECT marts.datamart_id,
  count(DISTINCT CASE WHEN p.present THEN p.table_id END) AS n_tables,
  count(DISTINCT CASE WHEN NOT p.present THEN p.table_id END) AS n_unknown,
  count(DISTINCT CASE WHEN p.present AND p.all_off THEN p.table_id END) AS n_inactive
FROM marts LEFT JOIN p ON p.datamart_id = marts.datamart_id
GROUP BY marts.datamart_id
