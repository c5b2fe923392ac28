-- High-water mark and row count of the target.
SELECT max(modified_at) AS mark, count(*) AS target_rows FROM dw_transactions
