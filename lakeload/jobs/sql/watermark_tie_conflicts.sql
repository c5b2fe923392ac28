-- Transactions with several different rows under one stamp.
SELECT TxnID, LastModified, count(*) AS n_variants
FROM (SELECT DISTINCT * FROM src_transactions)
GROUP BY TxnID, LastModified HAVING count(*) >= 2
