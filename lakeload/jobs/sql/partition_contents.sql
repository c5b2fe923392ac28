-- Size and freshness of each region's part of the target (how many files hold it is the writer's choice).
SELECT region_id, count(*) AS n_rows, count(*) FILTER (WHERE modified_at IS NULL) AS unstamped,
       min(modified_at) AS first_modified_at, max(modified_at) AS last_modified_at, 1 AS n_files
FROM dw_transactions GROUP BY region_id
