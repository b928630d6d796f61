-- Categories of each delivered order and of the same customer's next one, guests left out.
WITH orders AS (
  SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS ts
  FROM purchases
  WHERE order_status = 'delivered' AND customer_id <> repeat('0', 32) AND order_purchase_timestamp IS NOT NULL),
steps AS (
  SELECT order_id, lead(order_id) OVER (PARTITION BY customer_id ORDER BY ts, order_id) AS next_id FROM orders),
held AS (SELECT DISTINCT order_id, product_category FROM purchase_lines),
full_steps AS (
  SELECT * FROM steps WHERE order_id IN (SELECT order_id FROM held) AND next_id IN (SELECT order_id FROM held)),
pairs AS (
  SELECT a.product_category AS from_category, b.product_category AS to_category, count(*) AS n
  FROM full_steps s JOIN held a ON a.order_id = s.order_id JOIN held b ON b.order_id = s.next_id GROUP BY 1, 2),
before AS (SELECT product_category, count(*) AS n FROM full_steps s JOIN held a ON a.order_id = s.order_id GROUP BY 1),
after AS (SELECT product_category, count(*) AS n FROM full_steps s JOIN held b ON b.order_id = s.next_id GROUP BY 1)
SELECT from_category, to_category, p.n AS num_steps,
       CAST((2 * 10000 * CAST(p.n AS HUGEINT) + f.n) // (2 * f.n) AS DOUBLE) / 100 AS next_pct,
       CAST((2 * 100 * CAST(p.n AS HUGEINT) * (SELECT count(*) FROM full_steps) + f.n * t.n) // (2 * f.n * t.n) AS DOUBLE) / 100 AS lift
FROM pairs p
JOIN before f ON f.product_category IS NOT DISTINCT FROM from_category
JOIN after t ON t.product_category IS NOT DISTINCT FROM to_category
