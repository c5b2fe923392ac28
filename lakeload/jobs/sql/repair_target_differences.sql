-- Transactions whose target rows aren't exactly the extract's latest row up to the mark.
WITH mark AS (SELECT max(modified_at) AS m FROM dw_transactions),
due AS (
  SELECT TxnID AS txn_id, LineNo AS line_no, StoreCode AS store_code, RegionID AS region_id, CustomerRef AS customer_ref, Amount AS amount,
         CurrencyCode AS currency_code, TxnDate AS txn_date, LastModified AS modified_at, Status AS status, Channel AS channel, Note AS note
  FROM src_transactions, mark WHERE mark.m IS NOT NULL AND (LastModified IS NULL OR LastModified <= mark.m)
), expected AS (
  SELECT * FROM due
  QUALIFY row_number() OVER (
    PARTITION BY txn_id
    ORDER BY modified_at DESC NULLS LAST, line_no DESC NULLS LAST, store_code DESC NULLS LAST,
             region_id DESC NULLS LAST, customer_ref DESC NULLS LAST, amount DESC NULLS LAST,
             currency_code DESC NULLS LAST, txn_date DESC NULLS LAST, status DESC NULLS LAST,
             channel DESC NULLS LAST, note DESC NULLS LAST) = 1
), joined AS (
  SELECT coalesce(t.txn_id, e.txn_id) AS txn_id, count(t.txn_id) AS target_rows, count(e.txn_id) AS known,
    list_filter([
      CASE WHEN bool_or(t.line_no IS DISTINCT FROM e.line_no) THEN 'line_no' END, CASE WHEN bool_or(t.store_code IS DISTINCT FROM e.store_code) THEN 'store_code' END,
      CASE WHEN bool_or(t.region_id IS DISTINCT FROM e.region_id) THEN 'region_id' END, CASE WHEN bool_or(t.customer_ref IS DISTINCT FROM e.customer_ref) THEN 'customer_ref' END,
      CASE WHEN bool_or(t.amount IS DISTINCT FROM e.amount) THEN 'amount' END, CASE WHEN bool_or(t.currency_code IS DISTINCT FROM e.currency_code) THEN 'currency_code' END,
      CASE WHEN bool_or(t.txn_date IS DISTINCT FROM e.txn_date) THEN 'txn_date' END, CASE WHEN bool_or(t.modified_at IS DISTINCT FROM e.modified_at) THEN 'modified_at' END,
      CASE WHEN bool_or(t.status IS DISTINCT FROM e.status) THEN 'status' END, CASE WHEN bool_or(t.channel IS DISTINCT FROM e.channel) THEN 'channel' END,
      CASE WHEN bool_or(t.note IS DISTINCT FROM e.note) THEN 'note' END], lambda x: x IS NOT NULL) AS columns
  FROM dw_transactions t FULL JOIN expected e ON t.txn_id = e.txn_id GROUP BY 1
)
SELECT txn_id, CASE WHEN known = 0 THEN 'unknown' WHEN target_rows = 0 THEN 'missing' WHEN target_rows > 1 THEN 'repeated' ELSE 'changed' END AS issue,
  target_rows, CASE WHEN known = 0 OR target_rows = 0 THEN [] ELSE columns END AS columns
FROM joined WHERE (SELECT m FROM mark) IS NOT NULL AND (known = 0 OR target_rows <> 1 OR len(columns) > 0)
