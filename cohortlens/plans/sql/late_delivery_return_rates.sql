-- 90-day return rate by whether the first delivered order arrived late, on time or early, or without times.
WITH delivered AS (
    SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS ts FROM purchases
    WHERE order_status = 'delivered' AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
numbered AS (
    SELECT *, CAST(ts AS DATE) AS d, row_number() OVER (PARTITION BY customer_id ORDER BY ts, order_id) AS seq
    FROM delivered
),
firsts AS (
    SELECT customer_id, min(d) FILTER (WHERE seq = 1) AS first_date, min(order_id) FILTER (WHERE seq = 1) AS first_order_id,
           min(d) FILTER (WHERE seq = 2) AS second_date
    FROM numbered GROUP BY customer_id
),
times AS (SELECT DISTINCT order_id, order_delivered_timestamp AS dt, order_estimated_delivery_date AS et FROM purchases),
tagged AS (
    SELECT CASE WHEN t.dt IS NULL OR t.et IS NULL THEN 'unknown'
                WHEN CAST(t.dt AS DATE) > CAST(t.et AS DATE) THEN 'late' ELSE 'on_time_or_early' END AS first_delivery,
           coalesce(date_diff('day', f.first_date, f.second_date) <= 90, false) AS back
    FROM firsts f LEFT JOIN times t ON t.order_id = f.first_order_id
    WHERE date_diff('day', f.first_date, (SELECT max(d) FROM numbered)) >= 90
)
SELECT first_delivery, CAST(count(*) AS BIGINT) AS num_eligible, CAST(count(*) FILTER (WHERE back) AS BIGINT) AS num_returned,
       CAST((2 * CAST(count(*) FILTER (WHERE back) AS HUGEINT) * 10000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100.0 AS return_pct
FROM tagged GROUP BY first_delivery
