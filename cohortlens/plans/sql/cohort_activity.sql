-- Distinct buyers per cohort and month offset, every offset.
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
)
SELECT cohort_month, period_number, CAST(count(DISTINCT customer_id) AS BIGINT) AS num_active_customers
FROM periods GROUP BY cohort_month, period_number
