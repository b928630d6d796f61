-- Orders whose delivery times contradict their status or purchase time.
WITH o AS (SELECT DISTINCT * FROM purchases)
SELECT order_id, 'no_delivery_time' AS issue, customer_id FROM o
WHERE order_status = 'delivered' AND order_delivered_timestamp IS NULL
UNION ALL
SELECT order_id, 'delivered_before_purchase', customer_id FROM o
WHERE order_delivered_timestamp < order_purchase_timestamp
UNION ALL
SELECT order_id, 'delivery_without_status', customer_id FROM o
WHERE order_status <> 'delivered' AND order_delivered_timestamp IS NOT NULL
