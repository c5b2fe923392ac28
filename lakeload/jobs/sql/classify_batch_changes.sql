-- Insert, update or unchanged per key of the next merge batch.
WITH mark AS (SELECT max(modified_at) AS m FROM dw_transactions),
kept AS (
  SELECT TxnID AS txn_id, LineNo AS line_no, StoreCode AS store_code, RegionID AS region_id,
         CustomerRef AS customer_ref, Amount AS amount, CurrencyCode AS currency_code,
         TxnDate AS txn_date, LastModified AS modified_at, Status AS status,
         Channel AS channel, Note AS note
  FROM src_transactions, mark WHERE mark.m IS NULL OR LastModified > mark.m
  QUALIFY row_number() OVER (
    PARTITION BY TxnID
    ORDER BY LastModified DESC NULLS LAST, LineNo DESC NULLS LAST, StoreCode DESC NULLS LAST,
             RegionID DESC NULLS LAST, CustomerRef DESC NULLS LAST, Amount DESC NULLS LAST,
             CurrencyCode DESC NULLS LAST, TxnDate DESC NULLS LAST, Status DESC NULLS LAST,
             Channel DESC NULLS LAST, Note DESC NULLS LAST) = 1
)
SELECT k.txn_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM dw_transactions t WHERE t.txn_id = k.txn_id) THEN 'insert'
       WHEN EXISTS (SELECT 1 FROM dw_transactions t WHERE t.txn_id = k.txn_id
         AND t.line_no IS NOT DISTINCT FROM k.line_no AND t.store_code IS NOT DISTINCT FROM k.store_code
         AND t.region_id IS NOT DISTINCT FROM k.region_id AND t.customer_ref IS NOT DISTINCT FROM k.customer_ref
         AND t.amount IS NOT DISTINCT FROM k.amount AND t.currency_code IS NOT DISTINCT FROM k.currency_code
         AND t.txn_date IS NOT DISTINCT FROM k.txn_date AND t.modified_at IS NOT DISTINCT FROM k.modified_at
         AND t.status IS NOT DISTINCT FROM k.status AND t.channel IS NOT DISTINCT FROM k.channel
         AND t.note IS NOT DISTINCT FROM k.note) THEN 'unchanged'
       ELSE 'update' END AS change
FROM kept k
