-- Target after merging the source rows that the strict mark skipped for good: rows at
-- or before the mark without an equal or later version in the target, and unstamped
-- rows whose key the target lacks; one winning row per txn_id.
WITH mark AS (SELECT max(modified_at) AS m FROM dw_transactions),
held AS (SELECT txn_id, max(modified_at) AS latest FROM dw_transactions GROUP BY txn_id),
missed AS (
  SELECT TxnID AS txn_id, LineNo AS line_no, StoreCode AS store_code, RegionID AS region_id,
         CustomerRef AS customer_ref, Amount AS amount, CurrencyCode AS currency_code,
         TxnDate AS txn_date, LastModified AS modified_at, Status AS status,
         Channel AS channel, Note AS note
  FROM src_transactions s CROSS JOIN mark LEFT JOIN held h ON h.txn_id = s.TxnID
  WHERE mark.m IS NOT NULL
    AND CASE WHEN LastModified IS NULL THEN h.txn_id IS NULL
             ELSE LastModified <= mark.m AND (h.latest IS NULL OR h.latest < LastModified) END
),
kept AS (
  SELECT * FROM missed
  QUALIFY row_number() OVER (
    PARTITION BY txn_id
    ORDER BY modified_at DESC NULLS LAST, line_no DESC NULLS LAST, store_code DESC NULLS LAST,
             region_id DESC NULLS LAST, customer_ref DESC NULLS LAST, amount DESC NULLS LAST,
             currency_code DESC NULLS LAST, txn_date DESC NULLS LAST, status DESC NULLS LAST,
             channel DESC NULLS LAST, note DESC NULLS LAST) = 1
)
SELECT * FROM dw_transactions t WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.txn_id = t.txn_id)
UNION ALL
SELECT * FROM kept
