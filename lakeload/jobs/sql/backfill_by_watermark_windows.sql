-- Backfilled target: every source row with a stamp, renamed.
SELECT TxnID AS txn_id, LineNo AS line_no, StoreCode AS store_code, RegionID AS region_id,
       CustomerRef AS customer_ref, Amount AS amount, CurrencyCode AS currency_code,
       TxnDate AS txn_date, LastModified AS modified_at, Status AS status,
       Channel AS channel, Note AS note
FROM src_transactions
WHERE LastModified IS NOT NULL
