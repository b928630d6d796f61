-- Headline profile rows: one-time buyers, delivery days, review, category and payment mixes.
WITH o AS (SELECT DISTINCT * FROM purchases),
per_c AS (SELECT customer_id, count(*) AS n FROM o WHERE customer_id IS NOT NULL GROUP BY 1),
d AS (SELECT * FROM o WHERE order_status = 'delivered'),
dd AS (
    SELECT date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_timestamp AS DATE)) AS days
    FROM d WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_timestamp IS NOT NULL
),
rs AS (
    SELECT CAST(review_score AS VARCHAR) AS category, count(*) AS n FROM reviews
    WHERE review_score IS NOT NULL AND order_id IN (SELECT order_id FROM d) GROUP BY 1
),
cs AS (
    SELECT product_category AS category, count(*) AS n
    FROM (SELECT DISTINCT order_item_id, product_category FROM purchase_lines) GROUP BY 1
),
ps AS (SELECT payment_type AS category, count(*) AS n FROM payments GROUP BY 1)
SELECT 'one_time_buyer_pct' AS metric, CAST(NULL AS VARCHAR) AS category,
       CAST((2 * CAST(count(*) FILTER (WHERE n = 1) AS HUGEINT) * 10000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100.0
           AS value
FROM per_c
UNION ALL
SELECT 'mean_delivery_days', NULL,
       CAST(sign(sum(days)) * ((2 * abs(CAST(sum(days) AS HUGEINT)) * 100 + count(*)) // (2 * count(*))) AS DOUBLE) / 100.0
FROM dd
UNION ALL
SELECT 'review_score_pct', category,
       CAST((2 * CAST(n AS HUGEINT) * 10000 + (SELECT sum(n) FROM rs)) // (2 * (SELECT sum(n) FROM rs)) AS DOUBLE) / 100.0
FROM rs
UNION ALL
SELECT 'category_pct', category,
       CAST((2 * CAST(n AS HUGEINT) * 10000 + (SELECT sum(n) FROM cs)) // (2 * (SELECT sum(n) FROM cs)) AS DOUBLE) / 100.0
FROM cs
UNION ALL
SELECT 'payment_type_pct', category,
       CAST((2 * CAST(n AS HUGEINT) * 10000 + (SELECT sum(n) FROM ps)) // (2 * (SELECT sum(n) FROM ps)) AS DOUBLE) / 100.0
FROM ps
