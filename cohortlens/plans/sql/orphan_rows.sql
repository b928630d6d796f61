-- Child keys that match no parent row.
SELECT 'purchases.customer_id->buyers' AS relation, customer_id AS key_value, CAST(count(*) AS BIGINT) AS num_rows
FROM purchases WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'purchase_lines.order_id->purchases', order_id, count(*) FROM purchase_lines
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'payments.order_id->purchases', order_id, count(*) FROM payments
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'reviews.order_id->purchases', order_id, count(*) FROM reviews
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL) GROUP BY 2
