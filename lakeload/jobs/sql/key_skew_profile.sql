-- Rows and share of rows per store code.
SELECT StoreCode AS store_code, count(*) AS n_rows,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM src_transactions) AS share
FROM src_transactions GROUP BY StoreCode
