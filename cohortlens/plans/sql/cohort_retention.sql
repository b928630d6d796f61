-- Sparse retention grid for offsets 0 to 6; percentages rounded half up in integers.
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
sizes AS (
    SELECT strftime(first_ts, '%Y-%m') AS cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1
),
active AS (
    SELECT cohort_month, period_number, count(DISTINCT customer_id) AS num_active_customers
    FROM periods GROUP BY cohort_month, period_number
)
SELECT a.cohort_month, a.period_number, CAST(a.num_active_customers AS BIGINT) AS num_active_customers,
       CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST((2 * CAST(a.num_active_customers AS HUGEINT) * 10000 + s.cohort_size) // (2 * s.cohort_size) AS DOUBLE)
           / 100.0 AS retention_pct
FROM active a JOIN sizes s USING (cohort_month)
WHERE a.period_number BETWEEN 0 AND 6
