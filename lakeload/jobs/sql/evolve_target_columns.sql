-- Target after its columns changed (channel and note added, customer_ref renamed,
-- line_no and amount widened) and the rows past its mark were appended.
WITH mark AS (SELECT max(modified_at) AS m FROM dw_transactions)
SELECT txn_id, line_no::BIGINT AS line_no, store_code, region_id, customer_ref AS customer_id,
       amount::DECIMAL(20, 2) AS amount, currency_code, txn_date, modified_at, status,
       NULL::VARCHAR AS channel, NULL::VARCHAR AS note
FROM dw_transactions
UNION ALL
SELECT TxnID, LineNo, StoreCode, RegionID, CustomerRef, Amount, CurrencyCode, TxnDate, LastModified, Status, Channel, Note
FROM src_transactions, mark
WHERE mark.m IS NULL OR LastModified > mark.m
