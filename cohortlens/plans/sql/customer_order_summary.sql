-- One row per customer: orders, delivered orders and their span, revenue, mean review score.
WITH o AS (SELECT DISTINCT * FROM purchases WHERE customer_id IS NOT NULL),
lines AS (SELECT DISTINCT order_item_id, order_id, price + freight_value AS v FROM purchase_lines),
t AS (SELECT order_id, sum(v) AS total FROM lines GROUP BY 1),
r AS (SELECT order_id, sum(review_score) AS s, count(review_score) AS c FROM reviews GROUP BY 1),
j AS (
    SELECT o.*, t.total, r.s, r.c,
           o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL AS dlv
    FROM o LEFT JOIN t USING (order_id) LEFT JOIN r USING (order_id)
),
g AS (
    SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE dlv) AS nd,
           min(order_purchase_timestamp) FILTER (WHERE dlv) AS first_delivered,
           max(order_purchase_timestamp) FILTER (WHERE dlv) AS last_delivered,
           coalesce(sum(total) FILTER (WHERE dlv), 0) AS revenue, sum(s) AS s, sum(c) AS c
    FROM j GROUP BY customer_id
)
SELECT customer_id, CAST(n AS BIGINT) AS num_orders, CAST(nd AS BIGINT) AS num_delivered, first_delivered, last_delivered,
       CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CASE WHEN c IS NULL OR c = 0 THEN NULL ELSE CAST((2 * CAST(s AS HUGEINT) * 100 + c) // (2 * c) AS DOUBLE) / 100.0 END
           AS mean_review_score
FROM g
