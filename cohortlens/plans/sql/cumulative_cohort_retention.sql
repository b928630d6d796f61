-- Share of each cohort back at least once by each offset 1 to 6.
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
    SELECT year(first_ts) * 12 + month(first_ts) - 1 AS cohort_idx, count(*) AS cohort_size
    FROM firsts GROUP BY 1
),
last_month AS (SELECT max(year(ts) * 12 + month(ts) - 1) AS last_idx FROM delivered),
first_return AS (
    SELECT customer_id, min(period_number) AS first_period
    FROM periods WHERE period_number > 0 GROUP BY customer_id
),
cust AS (
    SELECT f.customer_id, year(f.first_ts) * 12 + month(f.first_ts) - 1 AS cohort_idx, r.first_period
    FROM firsts f LEFT JOIN first_return r USING (customer_id)
),
cells AS (
    SELECT s.cohort_idx, p.k, s.cohort_size
    FROM sizes s CROSS JOIN range(1, 7) AS p(k), last_month l
    WHERE s.cohort_idx + p.k <= l.last_idx
),
counted AS (
    SELECT c.cohort_idx, c.k, c.cohort_size,
           (SELECT count(*) FROM cust u WHERE u.cohort_idx = c.cohort_idx AND u.first_period <= c.k) AS n
    FROM cells c
)
SELECT printf('%04d-%02d', cohort_idx // 12, cohort_idx % 12 + 1) AS cohort_month,
       CAST(k AS BIGINT) AS period_number, CAST(n AS BIGINT) AS num_returned_customers,
       CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST((2 * CAST(n AS HUGEINT) * 10000 + cohort_size) // (2 * cohort_size) AS DOUBLE) / 100.0
           AS cumulative_retention_pct
FROM counted
