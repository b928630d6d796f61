-- 90-day return rate by the product categories of the customer's first delivered order.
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
elig AS (
    SELECT f.*, coalesce(date_diff('day', f.first_date, f.second_date) <= 90, false) AS back
    FROM firsts f, last_day l WHERE date_diff('day', f.first_date, l.last_date) >= 90
),
cats AS (SELECT DISTINCT order_id, product_category FROM purchase_lines)
SELECT c.product_category, CAST(count(*) AS BIGINT) AS num_eligible, CAST(count(*) FILTER (WHERE back) AS BIGINT) AS num_returned,
       CAST((2 * CAST(count(*) FILTER (WHERE back) AS HUGEINT) * 10000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100.0 AS return_pct
FROM elig e JOIN cats c ON c.order_id = e.first_order_id
GROUP BY c.product_category
