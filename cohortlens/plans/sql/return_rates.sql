-- Share of eligible customers with a second delivered order within 90, 180 and 365 days.
WITH delivered AS (
    SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS ts FROM purchases
    WHERE order_status = 'delivered' AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
numbered AS (
    SELECT *, CAST(ts AS DATE) AS d, row_number() OVER (PARTITION BY customer_id ORDER BY ts, order_id) AS seq
    FROM delivered
),
firsts AS (
    SELECT customer_id, min(ts) FILTER (WHERE seq = 1) AS first_ts, min(d) FILTER (WHERE seq = 1) AS first_date,
           min(order_id) FILTER (WHERE seq = 1) AS first_order_id, min(d) FILTER (WHERE seq = 2) AS second_date
    FROM numbered GROUP BY customer_id
),
last_day AS (SELECT max(d) AS last_date FROM numbered),
h AS (SELECT CAST(n AS INTEGER) AS horizon_days FROM (VALUES (90), (180), (365)) AS t(n)),
c AS (
    SELECT h.horizon_days,
           count(*) FILTER (WHERE date_diff('day', f.first_date, l.last_date) >= h.horizon_days) AS e,
           count(*) FILTER (WHERE date_diff('day', f.first_date, l.last_date) >= h.horizon_days
                             AND date_diff('day', f.first_date, f.second_date) <= h.horizon_days) AS r
    FROM h CROSS JOIN firsts f CROSS JOIN last_day l GROUP BY h.horizon_days
)
SELECT h.horizon_days, CAST(coalesce(c.e, 0) AS BIGINT) AS num_eligible, CAST(coalesce(c.r, 0) AS BIGINT) AS num_returned,
       CASE WHEN coalesce(c.e, 0) = 0 THEN NULL ELSE CAST((2 * CAST(c.r AS HUGEINT) * 10000 + c.e) // (2 * c.e) AS DOUBLE) / 100.0 END
           AS return_pct,
       CASE WHEN coalesce(c.e, 0) = 0 THEN NULL ELSE CAST((2 * CAST(c.e - c.r AS HUGEINT) * 10000 + c.e) // (2 * c.e) AS DOUBLE) / 100.0 END
           AS churn_pct
FROM h LEFT JOIN c USING (horizon_days)
