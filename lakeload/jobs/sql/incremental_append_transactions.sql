-- Target plus every renamed source row stamped strictly past the target's mark.
WITH mark AS (SELECT max(modified_at) AS m FROM dw_transactions)
SELECT * FROM dw_transactions
UNION ALL
SELECT TxnID, LineNo, StoreCode, RegionID, CustomerRef, Amount, CurrencyCode, TxnDate,
       LastModified, Status, Channel, Note
FROM src_transactions, mark
WHERE mark.m IS NULL OR LastModified > mark.m
