-- 90-day return rate by the lowest review score given to the first delivered order (null: no scored review).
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
scores AS (
    SELECT order_id, min(review_score) AS s FROM reviews WHERE review_score IS NOT NULL GROUP BY order_id
),
tagged AS (
    SELECT sc.s, coalesce(date_diff('day', f.first_date, f.second_date) <= 90, false) AS back
    FROM firsts f LEFT JOIN scores sc ON sc.order_id = f.first_order_id
    WHERE date_diff('day', f.first_date, (SELECT max(d) FROM numbered)) >= 90
)
SELECT CAST(s AS INTEGER) AS first_review_score, CAST(count(*) AS BIGINT) AS num_eligible,
       CAST(count(*) FILTER (WHERE back) AS BIGINT) AS num_returned,
       CAST((2 * CAST(count(*) FILTER (WHERE back) AS HUGEINT) * 10000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100.0 AS return_pct
FROM tagged GROUP BY s
