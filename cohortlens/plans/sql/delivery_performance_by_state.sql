-- Delivered orders, mean delivery days and late share per cleaned customer state.
WITH timed AS (
    SELECT DISTINCT order_id, customer_id,
           date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_timestamp AS DATE)) AS delivery_days,
           date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_timestamp AS DATE)) AS delay_days
    FROM purchases
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
      AND order_delivered_timestamp IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
),
s AS (SELECT customer_id, upper(trim(customer_state)) AS customer_state FROM buyers),
g AS (
    SELECT s.customer_state, count(*) AS n_orders, sum(delivery_days) AS days, count(*) FILTER (WHERE delay_days > 0) AS late
    FROM timed t LEFT JOIN s USING (customer_id) GROUP BY 1
)
SELECT customer_state, CAST(n_orders AS BIGINT) AS num_orders,
       CAST(sign(days) * ((2 * abs(CAST(days AS HUGEINT)) * 100 + n_orders) // (2 * n_orders)) AS DOUBLE) / 100.0
           AS mean_delivery_days,
       CAST((2 * CAST(late AS HUGEINT) * 10000 + n_orders) // (2 * n_orders) AS DOUBLE) / 100.0 AS late_pct
FROM g
