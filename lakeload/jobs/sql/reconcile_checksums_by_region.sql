-- Row counts and amount totals per region, expected against target.
WITH mark AS (SELECT max(modified_at) AS m FROM dw_transactions),
expected AS (
  SELECT RegionID AS region_id, Amount AS amount
  FROM src_transactions, mark WHERE LastModified <= mark.m
  QUALIFY row_number() OVER (
    PARTITION BY TxnID
    ORDER BY LastModified DESC NULLS LAST, LineNo DESC NULLS LAST, StoreCode DESC NULLS LAST,
             RegionID DESC NULLS LAST, CustomerRef DESC NULLS LAST, Amount DESC NULLS LAST,
             CurrencyCode DESC NULLS LAST, TxnDate DESC NULLS LAST, Status DESC NULLS LAST,
             Channel DESC NULLS LAST, Note DESC NULLS LAST) = 1
),
e AS (SELECT region_id, count(*) AS n, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS s
      FROM expected GROUP BY region_id),
a AS (SELECT region_id, count(*) AS n, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS s
      FROM dw_transactions GROUP BY region_id)
SELECT coalesce(e.region_id, a.region_id) AS region_id,
       coalesce(e.n, 0) AS expected_rows, coalesce(a.n, 0) AS target_rows,
       coalesce(e.s, 0)::DECIMAL(38,2) AS expected_amount, coalesce(a.s, 0)::DECIMAL(38,2) AS target_amount,
       coalesce(e.n, 0) = coalesce(a.n, 0) AND coalesce(e.s, 0) = coalesce(a.s, 0) AS matches
FROM e FULL OUTER JOIN a ON e.region_id IS NOT DISTINCT FROM a.region_id
