-- Each customer's successive delivered orders with a product, guests left out.
WITH orders AS (
  SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS ts
  FROM purchases
  WHERE order_status = 'delivered' AND customer_id <> repeat('0', 32) AND order_purchase_timestamp IS NOT NULL),
bought AS (
  SELECT DISTINCT o.order_id, customer_id, ts, product_id
  FROM orders o JOIN purchase_lines l ON l.order_id = o.order_id JOIN line_offers f ON f.order_item_id = l.order_item_id
  WHERE product_id IS NOT NULL),
gaps AS (
  SELECT product_id, customer_id,
         CAST(ts AS DATE) - CAST(lag(ts) OVER (PARTITION BY product_id, customer_id ORDER BY ts, order_id) AS DATE) AS gap
  FROM bought)
SELECT product_id, count(DISTINCT customer_id) AS num_customers,
       count(DISTINCT CASE WHEN gap IS NOT NULL THEN customer_id END) AS num_repeat_customers, count(gap) AS num_repurchases,
       CAST((20000 * count(DISTINCT CASE WHEN gap IS NOT NULL THEN customer_id END) + count(DISTINCT customer_id))
            // (2 * count(DISTINCT customer_id)) AS DOUBLE) / 100 AS repurchase_pct,
       CASE WHEN count(gap) > 0 THEN CAST((20 * sum(gap) + count(gap)) // (2 * count(gap)) AS DOUBLE) / 10 END AS mean_gap_days
FROM gaps GROUP BY product_id
