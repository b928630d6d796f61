-- Key values held by two or more rows in each raw table.
SELECT 'buyers' AS table_name, customer_id AS key_value, CAST(count(*) AS BIGINT) AS num_rows
FROM buyers WHERE customer_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'purchases', order_id, count(*) FROM purchases WHERE order_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'purchase_lines', CAST(order_item_id AS VARCHAR), count(*) FROM purchase_lines
WHERE order_item_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'payments', order_id || ':' || CAST(payment_sequential AS VARCHAR), count(*) FROM payments
WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'reviews', review_id, count(*) FROM reviews WHERE review_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
