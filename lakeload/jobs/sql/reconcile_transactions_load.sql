-- Expected rows (latest version per key up to the mark) against the target.
WITH mark AS (SELECT max(modified_at) AS m FROM dw_transactions),
expected AS (
  SELECT TxnID AS txn_id, LineNo AS line_no, StoreCode AS store_code, RegionID AS region_id,
         CustomerRef AS customer_ref, Amount AS amount, CurrencyCode AS currency_code,
         TxnDate AS txn_date, LastModified AS modified_at, Status AS status,
         Channel AS channel, Note AS note
  FROM src_transactions, mark WHERE LastModified <= mark.m
  QUALIFY row_number() OVER (
    PARTITION BY TxnID
    ORDER BY LastModified DESC NULLS LAST, LineNo DESC NULLS LAST, StoreCode DESC NULLS LAST,
             RegionID DESC NULLS LAST, CustomerRef DESC NULLS LAST, Amount DESC NULLS LAST,
             CurrencyCode DESC NULLS LAST, TxnDate DESC NULLS LAST, Status DESC NULLS LAST,
             Channel DESC NULLS LAST, Note DESC NULLS LAST) = 1
),
e AS (SELECT *, count(*) AS n FROM expected GROUP BY ALL),
a AS (SELECT *, count(*) AS n FROM dw_transactions GROUP BY ALL),
j AS (
  SELECT coalesce(e.n, 0) AS en, coalesce(a.n, 0) AS an FROM e FULL OUTER JOIN a
  ON e.txn_id IS NOT DISTINCT FROM a.txn_id AND e.line_no IS NOT DISTINCT FROM a.line_no
  AND e.store_code IS NOT DISTINCT FROM a.store_code AND e.region_id IS NOT DISTINCT FROM a.region_id
  AND e.customer_ref IS NOT DISTINCT FROM a.customer_ref AND e.amount IS NOT DISTINCT FROM a.amount
  AND e.currency_code IS NOT DISTINCT FROM a.currency_code AND e.txn_date IS NOT DISTINCT FROM a.txn_date
  AND e.modified_at IS NOT DISTINCT FROM a.modified_at AND e.status IS NOT DISTINCT FROM a.status
  AND e.channel IS NOT DISTINCT FROM a.channel AND e.note IS NOT DISTINCT FROM a.note
)
SELECT (SELECT m FROM mark) AS mark, CAST(sum(en) AS BIGINT) AS expected_rows,
       CAST(sum(an) AS BIGINT) AS target_rows,
       CAST(sum(greatest(en - an, 0)) AS BIGINT) AS missing_rows,
       CAST(sum(greatest(an - en, 0)) AS BIGINT) AS unexpected_rows
FROM j
