-- Row count of each raw table, repeats included.
SELECT 'buyers' AS table_name, CAST(count(*) AS BIGINT) AS num_rows FROM buyers
UNION ALL SELECT 'purchases', count(*) FROM purchases
UNION ALL SELECT 'purchase_lines', count(*) FROM purchase_lines
UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'reviews', count(*) FROM reviews
