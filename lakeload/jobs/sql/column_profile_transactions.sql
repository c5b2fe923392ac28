-- NULLs, distinct values, minimum and maximum of every extract column, as text.
WITH s AS (SELECT * FROM src_transactions)
SELECT 'TxnID' AS column_name, count(*) FILTER (WHERE TxnID IS NULL) AS null_rows, count(DISTINCT TxnID) AS distinct_values, CAST(min(TxnID) AS VARCHAR) AS min_value, CAST(max(TxnID) AS VARCHAR) AS max_value FROM s
UNION ALL SELECT 'LineNo', count(*) FILTER (WHERE LineNo IS NULL), count(DISTINCT LineNo), CAST(min(LineNo) AS VARCHAR), CAST(max(LineNo) AS VARCHAR) FROM s
UNION ALL SELECT 'StoreCode', count(*) FILTER (WHERE StoreCode IS NULL), count(DISTINCT StoreCode), min(StoreCode), max(StoreCode) FROM s
UNION ALL SELECT 'RegionID', count(*) FILTER (WHERE RegionID IS NULL), count(DISTINCT RegionID), CAST(min(RegionID) AS VARCHAR), CAST(max(RegionID) AS VARCHAR) FROM s
UNION ALL SELECT 'CustomerRef', count(*) FILTER (WHERE CustomerRef IS NULL), count(DISTINCT CustomerRef), min(CustomerRef), max(CustomerRef) FROM s
UNION ALL SELECT 'Amount', count(*) FILTER (WHERE Amount IS NULL), count(DISTINCT Amount), CAST(min(Amount) AS VARCHAR), CAST(max(Amount) AS VARCHAR) FROM s
UNION ALL SELECT 'CurrencyCode', count(*) FILTER (WHERE CurrencyCode IS NULL), count(DISTINCT CurrencyCode), min(CurrencyCode), max(CurrencyCode) FROM s
UNION ALL SELECT 'TxnDate', count(*) FILTER (WHERE TxnDate IS NULL), count(DISTINCT TxnDate), strftime(min(TxnDate) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), strftime(max(TxnDate) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') FROM s
UNION ALL SELECT 'LastModified', count(*) FILTER (WHERE LastModified IS NULL), count(DISTINCT LastModified), strftime(min(LastModified) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), strftime(max(LastModified) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') FROM s
UNION ALL SELECT 'Status', count(*) FILTER (WHERE Status IS NULL), count(DISTINCT Status), min(Status), max(Status) FROM s
UNION ALL SELECT 'Channel', count(*) FILTER (WHERE Channel IS NULL), count(DISTINCT Channel), min(Channel), max(Channel) FROM s
UNION ALL SELECT 'Note', count(*) FILTER (WHERE Note IS NULL), count(DISTINCT Note), min(Note), max(Note) FROM s
