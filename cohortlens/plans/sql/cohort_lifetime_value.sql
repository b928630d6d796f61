-- Cumulative revenue per cohort customer by offset 0 to 6.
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
sizes AS (
    SELECT year(first_ts) * 12 + month(first_ts) - 1 AS cohort_idx, count(*) AS cohort_size
    FROM firsts GROUP BY 1
),
last_month AS (SELECT max(year(ts) * 12 + month(ts) - 1) AS last_idx FROM delivered),
per_period AS (
    SELECT year(f.first_ts) * 12 + month(f.first_ts) - 1 AS cohort_idx,
           (year(o.ts) * 12 + month(o.ts)) - (year(f.first_ts) * 12 + month(f.first_ts)) AS period_number,
           sum(o.revenue) AS revenue
    FROM order_revenue o JOIN firsts f USING (customer_id)
    GROUP BY 1, 2
),
cells AS (
    SELECT s.cohort_idx, p.k, s.cohort_size,
           (SELECT coalesce(sum(r.revenue), 0) FROM per_period r
             WHERE r.cohort_idx = s.cohort_idx AND r.period_number BETWEEN 0 AND p.k) AS cum
    FROM sizes s CROSS JOIN range(0, 7) AS p(k), last_month l
    WHERE s.cohort_idx + p.k <= l.last_idx
)
SELECT printf('%04d-%02d', cohort_idx // 12, cohort_idx % 12 + 1) AS cohort_month,
       CAST(k AS BIGINT) AS period_number, CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST(cum AS DECIMAL(38,2)) AS cumulative_revenue,
       CAST(CAST((2 * CAST(cum * 100 AS HUGEINT) + cohort_size) // (2 * cohort_size) AS DECIMAL(38,0)) / 100
            AS DECIMAL(38,2)) AS revenue_per_customer
FROM cells
