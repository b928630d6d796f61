-- Daily delivered orders, buyers and line revenue once the whole stream has arrived.
WITH delivered AS (
    SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS ts FROM purchases
    WHERE order_status = 'delivered' AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
lines AS (SELECT DISTINCT order_item_id, order_id, price + freight_value AS v FROM purchase_lines),
o AS (
    SELECT d.order_id, d.customer_id, CAST(d.ts AS DATE) AS purchase_date, coalesce(sum(l.v), 0) AS revenue
    FROM delivered d LEFT JOIN lines l USING (order_id) GROUP BY 1, 2, 3
)
SELECT purchase_date, CAST(count(*) AS BIGINT) AS num_orders, CAST(count(DISTINCT customer_id) AS BIGINT) AS num_customers,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM o GROUP BY 1
