-- Rows read, loaded (distinct valid keys), repeated and rejected per raw table.
WITH ids AS (SELECT DISTINCT order_id FROM purchases WHERE order_id IS NOT NULL),
t AS (
    SELECT 'buyers' AS table_name, customer_id AS k, customer_id IS NULL AS rejected FROM buyers
    UNION ALL
    SELECT 'purchases', order_id,
           order_id IS NULL OR customer_id IS NULL OR order_purchase_timestamp IS NULL FROM purchases
    UNION ALL
    SELECT 'purchase_lines', CAST(order_item_id AS VARCHAR),
           order_item_id IS NULL OR order_id IS NULL OR order_id NOT IN (SELECT order_id FROM ids) FROM purchase_lines
    UNION ALL
    SELECT 'payments', order_id || ':' || CAST(payment_sequential AS VARCHAR),
           order_id IS NULL OR payment_sequential IS NULL OR order_id NOT IN (SELECT order_id FROM ids) FROM payments
    UNION ALL
    SELECT 'reviews', review_id,
           review_id IS NULL OR order_id IS NULL OR order_id NOT IN (SELECT order_id FROM ids) FROM reviews
)
SELECT table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(DISTINCT k) FILTER (WHERE NOT rejected) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE NOT rejected) - count(DISTINCT k) FILTER (WHERE NOT rejected) AS BIGINT) AS rows_repeated,
       CAST(count(*) FILTER (WHERE rejected) AS BIGINT) AS rows_rejected
FROM t GROUP BY table_name
