-- Retention grid with every offset 0 to 6 up to the last month of data.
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
active AS (
    SELECT cohort_month, period_number, count(DISTINCT customer_id) AS num_active_customers
    FROM periods GROUP BY cohort_month, period_number
),
cells AS (
    SELECT printf('%04d-%02d', s.cohort_idx // 12, s.cohort_idx % 12 + 1) AS cohort_month,
           CAST(p.period_number AS BIGINT) AS period_number, s.cohort_size
    FROM sizes s CROSS JOIN range(0, 7) AS p(period_number), last_month l
    WHERE s.cohort_idx + p.period_number <= l.last_idx
)
SELECT c.cohort_month, c.period_number,
       CAST(coalesce(a.num_active_customers, 0) AS BIGINT) AS num_active_customers,
       CAST(c.cohort_size AS BIGINT) AS cohort_size,
       CAST((2 * CAST(coalesce(a.num_active_customers, 0) AS HUGEINT) * 10000 + c.cohort_size)
            // (2 * c.cohort_size) AS DOUBLE) / 100.0 AS retention_pct
FROM cells c LEFT JOIN active a USING (cohort_month, period_number)
