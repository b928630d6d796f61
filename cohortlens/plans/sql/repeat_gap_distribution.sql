-- Days between consecutive delivered orders of a customer, in 30-day bins capped at 360.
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
gaps AS (
    SELECT date_diff('day', p.d, n.d) AS gap FROM numbered n JOIN numbered p
    ON n.customer_id = p.customer_id AND n.seq = p.seq + 1
),
b AS (SELECT CAST(least(floor(gap / 30) * 30, 360) AS INTEGER) AS gap_bin_start, count(*) AS n FROM gaps GROUP BY 1)
SELECT gap_bin_start, CAST(n AS BIGINT) AS num_gaps,
       CAST((2 * CAST(n AS HUGEINT) * 10000 + (SELECT sum(n) FROM b)) // (2 * (SELECT sum(n) FROM b)) AS DOUBLE) / 100.0
           AS pct_of_gaps
FROM b
