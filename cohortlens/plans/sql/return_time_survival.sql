-- Kaplan-Meier curve of days from first to second delivered order, no-return customers censored.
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
t AS (
    SELECT CASE WHEN second_date IS NOT NULL THEN date_diff('day', first_date, second_date)
                ELSE date_diff('day', first_date, (SELECT last_date FROM last_day)) END AS day,
           second_date IS NOT NULL AS event
    FROM firsts
),
g AS (SELECT CAST(day AS BIGINT) AS day, count(*) FILTER (WHERE event) AS ev, count(*) FILTER (WHERE NOT event) AS ce
      FROM t GROUP BY 1),
r AS (SELECT *, sum(ev + ce) OVER (ORDER BY day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk FROM g)
SELECT day, CAST(at_risk AS BIGINT) AS num_at_risk, CAST(ev AS BIGINT) AS num_events, CAST(ce AS BIGINT) AS num_censored,
       exp(sum(ln(1.0 - CAST(ev AS DOUBLE) / at_risk)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
           AS survival
FROM r
