-- Current version of each transaction: latest stamp, then greatest remaining columns.
SELECT TxnID AS txn_id, LineNo AS line_no, StoreCode AS store_code, RegionID AS region_id,
       CustomerRef AS customer_ref, Amount AS amount, CurrencyCode AS currency_code,
       TxnDate AS txn_date, LastModified AS modified_at, Status AS status,
       Channel AS channel, Note AS note
FROM src_transactions
QUALIFY row_number() OVER (
  PARTITION BY TxnID
  ORDER BY LastModified DESC NULLS LAST, LineNo DESC NULLS LAST, StoreCode DESC NULLS LAST,
           RegionID DESC NULLS LAST, CustomerRef DESC NULLS LAST, Amount DESC NULLS LAST,
           CurrencyCode DESC NULLS LAST, TxnDate DESC NULLS LAST, Status DESC NULLS LAST,
           Channel DESC NULLS LAST, Note DESC NULLS LAST) = 1
