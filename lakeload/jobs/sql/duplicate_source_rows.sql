-- Rows the extract delivers more than once.
SELECT TxnID, LineNo, StoreCode, RegionID, CustomerRef, Amount, CurrencyCode, TxnDate,
       LastModified, Status, Channel, Note, count(*) AS copies
FROM src_transactions GROUP BY ALL HAVING count(*) >= 2
