-- What each six-hour batch of corrections does to the target (files are the writer's choice).
WITH mark AS (SELECT max(modified_at) AS m FROM dw_transactions),
due AS (
  SELECT DISTINCT TxnID AS txn_id, LastModified AS stamp, to_timestamp(floor(epoch(LastModified) / 21600) * 21600) AS batch_start
  FROM src_corrections, mark WHERE LastModified IS NOT NULL AND (mark.m IS NULL OR LastModified > mark.m)
), keys AS (SELECT batch_start, txn_id, max(stamp) AS stamp FROM due GROUP BY ALL),
seen AS (
  SELECT k.*, txn_id IN (SELECT txn_id FROM dw_transactions) AS held,
    row_number() OVER (PARTITION BY txn_id ORDER BY batch_start) AS nth FROM keys k
), copies AS (SELECT txn_id, count(*) AS n FROM dw_transactions GROUP BY txn_id),
per_batch AS (
  SELECT batch_start, count(*) FILTER (WHERE NOT held AND nth = 1) AS inserted, count(*) FILTER (WHERE held OR nth > 1) AS replaced,
    coalesce(sum(coalesce(n, 0) - 1) FILTER (WHERE nth = 1), 0) AS shrunk, max(stamp) AS watermark
  FROM seen LEFT JOIN copies USING (txn_id) GROUP BY batch_start
)
SELECT batch_start, inserted, replaced,
  ((SELECT count(*) FROM dw_transactions) - sum(shrunk) OVER (ORDER BY batch_start))::BIGINT AS target_rows, watermark
FROM per_batch
