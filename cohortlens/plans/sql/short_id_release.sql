-- Every customer and order id with its short id and the number of rows that hold it.
WITH held AS (
  SELECT 'customer' AS id_kind, customer_id AS source_id FROM buyers
  UNION ALL SELECT 'customer', customer_id FROM purchases
  UNION ALL SELECT 'order', order_id FROM purchases
  UNION ALL SELECT 'order', order_id FROM purchase_lines
  UNION ALL SELECT 'order', order_id FROM payments
  UNION ALL SELECT 'order', order_id FROM reviews),
ids AS (
  SELECT id_kind, source_id, count(*) AS num_rows, row_number() OVER (PARTITION BY id_kind ORDER BY source_id) AS n
  FROM held WHERE source_id IS NOT NULL GROUP BY id_kind, source_id)
SELECT id_kind, source_id, CASE id_kind WHEN 'customer' THEN printf('C%06d', n) ELSE printf('O%07d', n) END AS short_id, num_rows
FROM ids
