-- Sparse weekly retention grid (Monday-to-Sunday weeks) for week offsets 0 to 12; half-up percentages.
WITH delivered AS (
    SELECT DISTINCT customer_id,
           CAST(floor(date_diff('day', DATE '1970-01-05', CAST(order_purchase_timestamp AS DATE)) / 7.0) AS BIGINT) AS w
    FROM purchases
    WHERE order_status = 'delivered' AND customer_id IS NOT NULL
      AND order_purchase_timestamp IS NOT NULL
),
firsts AS (
    SELECT customer_id, min(w) AS cw FROM delivered GROUP BY customer_id
),
sizes AS (
    SELECT cw, count(*) AS cohort_size FROM firsts GROUP BY cw
),
active AS (
    SELECT f.cw, d.w - f.cw AS period_number, count(DISTINCT d.customer_id) AS num_active_customers
    FROM delivered d JOIN firsts f USING (customer_id)
    GROUP BY f.cw, d.w - f.cw
)
SELECT DATE '1970-01-05' + CAST(a.cw * 7 AS INTEGER) AS cohort_week,
       CAST(a.period_number AS BIGINT) AS period_number,
       CAST(a.num_active_customers AS BIGINT) AS num_active_customers,
       CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST((2 * CAST(a.num_active_customers AS HUGEINT) * 10000 + s.cohort_size) // (2 * s.cohort_size) AS DOUBLE)
           / 100.0 AS retention_pct
FROM active a JOIN sizes s USING (cw)
WHERE a.period_number BETWEEN 0 AND 12
