-- What was known of each customer at every month end from July 2019 to March 2021, and whether they then came back.
WITH dates AS (SELECT last_day(CAST(m AS DATE)) AS s FROM generate_series(TIMESTAMP '2019-07-01', TIMESTAMP '2021-03-01', INTERVAL 1 MONTH) t(m)),
value AS (
  SELECT order_id, sum(price + freight_value) AS total
  FROM (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM purchase_lines) GROUP BY order_id),
orders AS (
  SELECT o.*, total FROM (
    SELECT DISTINCT order_id, customer_id, CAST(order_purchase_timestamp AS DATE) AS d, CAST(order_delivered_timestamp AS DATE) AS arrived,
           CAST(order_estimated_delivery_date AS DATE) AS promised
    FROM purchases WHERE order_status = 'delivered' AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL) o
  LEFT JOIN value USING (order_id)),
bought AS (
  SELECT s, customer_id, min(d) AS first, max(d) AS last, count(*) AS n, sum(total) AS spend,
         count(*) FILTER (WHERE arrived <= s AND arrived > promised) AS late
  FROM dates JOIN orders ON d <= s GROUP BY s, customer_id),
told AS (
  SELECT s, customer_id, avg(review_score) AS score
  FROM dates JOIN orders ON d <= s JOIN reviews r ON r.order_id = orders.order_id AND CAST(review_answer_timestamp AS DATE) <= s
  GROUP BY s, customer_id),
back AS (SELECT DISTINCT s, customer_id FROM dates JOIN orders ON d > s AND d <= s + 180)
SELECT b.s AS snapshot_date, b.customer_id, b.s - first AS days_since_first, b.s - last AS days_since_last, n AS num_orders,
       CAST(coalesce(spend, 0) AS DECIMAL(38, 2)) AS spend, late AS num_late, score AS mean_score,
       CASE WHEN b.s + 180 <= (SELECT max(d) FROM orders) THEN back.s IS NOT NULL END AS returned
FROM bought b LEFT JOIN told t ON t.s = b.s AND t.customer_id = b.customer_id
LEFT JOIN back ON back.s = b.s AND back.customer_id = b.customer_id
