-- Delivered orders, buyers and revenue per cleaned customer state and month.
WITH delivered AS (
    SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS ts FROM purchases
    WHERE order_status = 'delivered' AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
lines AS (SELECT DISTINCT order_item_id, order_id, price + freight_value AS v FROM purchase_lines),
o AS (
    SELECT d.order_id, d.customer_id, d.ts, coalesce(sum(l.v), 0) AS revenue
    FROM delivered d LEFT JOIN lines l USING (order_id) GROUP BY 1, 2, 3
),
s AS (SELECT customer_id, upper(trim(customer_state)) AS customer_state FROM buyers)
SELECT s.customer_state, strftime(o.ts, '%Y-%m') AS order_month, CAST(count(*) AS BIGINT) AS num_orders,
       CAST(count(DISTINCT o.customer_id) AS BIGINT) AS num_customers, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM o LEFT JOIN s USING (customer_id) GROUP BY 1, 2
