-- Source rows without a stamp, or at or below the mark and not superseded by the target.
WITH mark AS (SELECT max(modified_at) AS m FROM dw_transactions),
tk AS (SELECT txn_id, max(modified_at) AS tmax FROM dw_transactions GROUP BY txn_id),
s AS (
  SELECT TxnID AS txn_id, LineNo AS line_no, StoreCode AS store_code, RegionID AS region_id,
         CustomerRef AS customer_ref, Amount AS amount, CurrencyCode AS currency_code,
         TxnDate AS txn_date, LastModified AS modified_at, Status AS status,
         Channel AS channel, Note AS note
  FROM src_transactions
)
SELECT s.*, CASE WHEN s.modified_at IS NULL THEN 'no_watermark' ELSE 'late' END AS reason
FROM s LEFT JOIN tk ON tk.txn_id = s.txn_id, mark
WHERE s.modified_at IS NULL
   OR (s.modified_at <= mark.m AND (tk.tmax IS NULL OR tk.tmax < s.modified_at))
