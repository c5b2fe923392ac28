-- What each region of the backfilled target holds, before and after compaction alike.
SELECT RegionID AS region_id, count(*) AS n_rows, count(DISTINCT TxnID) AS transactions,
       sum(Amount)::DECIMAL(38, 2) AS revenue
FROM src_transactions
WHERE LastModified IS NOT NULL
GROUP BY RegionID
