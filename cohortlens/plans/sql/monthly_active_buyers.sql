-- Per month: active, new and returning delivered buyers, orders and revenue.
WITH delivered AS (
    SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS ts
    FROM purchases
    WHERE order_status = 'delivered' AND customer_id IS NOT NULL
      AND order_purchase_timestamp IS NOT NULL
),
firsts AS (
    SELECT customer_id, min(ts) AS first_ts FROM delivered GROUP BY customer_id
),
periods AS (
    SELECT d.order_id, d.customer_id, strftime(f.first_ts, '%Y-%m') AS cohort_month,
           strftime(d.ts, '%Y-%m') AS order_month,
           CAST((year(d.ts) * 12 + month(d.ts)) - (year(f.first_ts) * 12 + month(f.first_ts)) AS BIGINT)
               AS period_number
    FROM delivered d JOIN firsts f USING (customer_id)
),
lines AS (
    SELECT order_item_id, any_value(order_id) AS order_id, any_value(price + freight_value) AS line_value
    FROM (SELECT DISTINCT order_item_id, order_id, price, freight_value FROM purchase_lines)
    GROUP BY order_item_id
),
order_revenue AS (
    SELECT d.order_id, d.customer_id, d.ts, coalesce(sum(l.line_value), 0) AS revenue
    FROM delivered d LEFT JOIN lines l USING (order_id)
    GROUP BY d.order_id, d.customer_id, d.ts
)
SELECT strftime(o.ts, '%Y-%m') AS order_month,
       CAST(count(DISTINCT o.customer_id) AS BIGINT) AS active_customers,
       CAST(count(DISTINCT o.customer_id) FILTER (WHERE strftime(f.first_ts, '%Y-%m') = strftime(o.ts, '%Y-%m'))
            AS BIGINT) AS new_customers,
       CAST(count(DISTINCT o.customer_id) - count(DISTINCT o.customer_id)
            FILTER (WHERE strftime(f.first_ts, '%Y-%m') = strftime(o.ts, '%Y-%m')) AS BIGINT) AS returning_customers,
       CAST(count(*) AS BIGINT) AS num_orders,
       CAST(sum(o.revenue) AS DECIMAL(38,2)) AS revenue
FROM order_revenue o JOIN firsts f USING (customer_id)
GROUP BY 1
