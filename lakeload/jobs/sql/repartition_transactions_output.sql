-- Rows per region; co-location puts each region in exactly one file.
SELECT RegionID AS region_id, count(*) AS n_rows, CAST(1 AS BIGINT) AS n_files
FROM src_transactions GROUP BY RegionID
