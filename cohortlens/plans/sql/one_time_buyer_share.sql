-- Per cohort, customers with exactly one delivered order.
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
per_customer AS (
    SELECT customer_id, strftime(min(ts), '%Y-%m') AS cohort_month, count(*) AS n
    FROM delivered GROUP BY customer_id
)
SELECT cohort_month, CAST(count(*) AS BIGINT) AS cohort_size,
       CAST(count(*) FILTER (WHERE n = 1) AS BIGINT) AS one_time_customers,
       CAST((2 * CAST(count(*) FILTER (WHERE n = 1) AS HUGEINT) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE)
           / 10.0 AS one_time_pct
FROM per_customer GROUP BY cohort_month
