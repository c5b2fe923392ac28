-- Every source row exactly once.
SELECT * FROM src_transactions
