-- Incremental state of the target at its mark.
WITH mark AS (SELECT max(modified_at) AS m FROM dw_transactions),
tk AS (SELECT txn_id, count(*) AS n, max(modified_at) AS tmax FROM dw_transactions GROUP BY txn_id),
v AS (SELECT DISTINCT TxnID, LastModified FROM src_transactions),
j AS (SELECT v.*, tk.n, tk.tmax FROM v LEFT JOIN tk ON tk.txn_id = v.TxnID)
SELECT (SELECT m FROM mark) AS mark,
  (SELECT count(*) FROM tk WHERE n > 1) AS loaded_twice,
  (SELECT count(*) FROM j, mark WHERE CASE WHEN mark.m IS NULL THEN LastModified IS NOT NULL
                                           ELSE LastModified > mark.m END) AS pending,
  (SELECT count(*) FROM j, mark WHERE LastModified <= mark.m AND (tmax IS NULL OR tmax < LastModified)) AS missed,
  (SELECT count(DISTINCT TxnID) FROM j WHERE LastModified IS NULL AND n IS NULL) AS unstamped
