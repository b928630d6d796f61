-- Whether customers come back within 180 days of their first order with a seller, guests left out.
WITH delivered AS (
  SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS ts, CAST(order_purchase_timestamp AS DATE) AS day
  FROM purchases
  WHERE order_status = 'delivered' AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
orders AS (SELECT * FROM delivered WHERE customer_id <> repeat('0', 32)),
sold AS (
  SELECT DISTINCT o.*, seller_id
  FROM orders o JOIN purchase_lines l ON l.order_id = o.order_id JOIN line_offers f ON f.order_item_id = l.order_item_id
  WHERE seller_id IS NOT NULL),
firsts AS (SELECT * FROM sold QUALIFY row_number() OVER (PARTITION BY seller_id, customer_id ORDER BY ts, order_id) = 1),
seen AS (
  SELECT f.seller_id, day <= (SELECT max(day) FROM delivered) - 180 AS eligible,
         EXISTS (SELECT 1 FROM orders o WHERE o.customer_id = f.customer_id AND (o.ts, o.order_id) > (f.ts, f.order_id) AND o.day <= f.day + 180) AS back,
         EXISTS (SELECT 1 FROM sold s WHERE s.customer_id = f.customer_id AND s.seller_id = f.seller_id
                 AND (s.ts, s.order_id) > (f.ts, f.order_id) AND s.day <= f.day + 180) AS back_same
  FROM firsts f),
totals AS (
  SELECT seller_id, count(*) AS num_customers, count(*) FILTER (WHERE eligible) AS num_eligible,
         count(*) FILTER (WHERE eligible AND back) AS num_returned, count(*) FILTER (WHERE eligible AND back_same) AS num_returned_same
  FROM seen GROUP BY seller_id)
SELECT *, CASE WHEN num_eligible > 0 THEN CAST((20000 * num_returned + num_eligible) // (2 * num_eligible) AS DOUBLE) / 100 END AS return_pct,
       CASE WHEN num_eligible > 0 THEN CAST((20000 * num_returned_same + num_eligible) // (2 * num_eligible) AS DOUBLE) / 100 END AS same_seller_pct
FROM totals
