-- Cohort revenue per offset 0 to 6 and its share of the cohort's offset-0 revenue.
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
),
cells AS (
    SELECT strftime(f.first_ts, '%Y-%m') AS cohort_month,
           CAST((year(o.ts) * 12 + month(o.ts)) - (year(f.first_ts) * 12 + month(f.first_ts)) AS BIGINT)
               AS period_number,
           sum(o.revenue) AS revenue
    FROM order_revenue o JOIN firsts f USING (customer_id)
    GROUP BY 1, 2
),
base AS (SELECT cohort_month, revenue AS base FROM cells WHERE period_number = 0)
SELECT c.cohort_month, c.period_number, CAST(c.revenue AS DECIMAL(38,2)) AS revenue,
       CASE WHEN b.base = 0 THEN NULL ELSE
         CAST((2 * CAST(c.revenue * 100 AS HUGEINT) * 10000 + CAST(b.base * 100 AS HUGEINT))
              // (2 * CAST(b.base * 100 AS HUGEINT)) AS DOUBLE) / 100.0 END AS revenue_pct
FROM cells c JOIN base b USING (cohort_month)
WHERE c.period_number BETWEEN 0 AND 6
