-- Retention grid for offsets 0 to 6 split by the buyer's cleaned state.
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
states AS (SELECT customer_id, any_value(upper(trim(customer_state))) AS customer_state FROM buyers GROUP BY 1),
tagged AS (
    SELECT p.*, s.customer_state, strftime(f.first_ts, '%Y-%m') AS cm
    FROM periods p JOIN firsts f USING (customer_id) LEFT JOIN states s USING (customer_id)
),
sizes AS (
    SELECT s.customer_state, strftime(f.first_ts, '%Y-%m') AS cohort_month, count(*) AS cohort_size
    FROM firsts f LEFT JOIN states s USING (customer_id) GROUP BY 1, 2
),
active AS (
    SELECT customer_state, cohort_month, period_number, count(DISTINCT customer_id) AS n
    FROM tagged WHERE period_number BETWEEN 0 AND 6 GROUP BY 1, 2, 3
)
SELECT a.customer_state, a.cohort_month, a.period_number, CAST(a.n AS BIGINT) AS num_active_customers,
       CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST((2 * CAST(a.n AS HUGEINT) * 10000 + s.cohort_size) // (2 * s.cohort_size) AS DOUBLE) / 100.0
           AS retention_pct
FROM active a JOIN sizes s ON a.cohort_month = s.cohort_month
    AND a.customer_state IS NOT DISTINCT FROM s.customer_state
