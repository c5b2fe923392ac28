-- Tables covered by two or more active schedule requests.
WITH r AS (SELECT * FROM ingestion_schedule WHERE active_flag IS DISTINCT FROM 'N'),
ids AS (SELECT DISTINCT connection_id, table_id FROM table_metadata),
cov AS (
  SELECT r.schedule_id, ids.table_id, r.cron_expression
  FROM r JOIN ids ON ids.connection_id = r.connection_id AND ids.table_id = r.table_id
  WHERE r.table_id IS NOT NULL
  UNION ALL
  SELECT r.schedule_id, ids.table_id, r.cron_expression
  FROM r JOIN ids ON ids.connection_id = r.connection_id
  WHERE r.table_id IS NULL
),
c AS (SELECT schedule_id, table_id,
             CASE WHEN cron_expression IS NULL OR trim(cron_expression) = '' THEN '0 2 * * *'
                  ELSE trim(cron_expression) END AS cron FROM cov)
SELECT table_id, count(DISTINCT schedule_id) AS n_requests, list_sort(list(DISTINCT cron)) AS crons
FROM c GROUP BY table_id HAVING count(DISTINCT schedule_id) >= 2
