-- Orders whose payments do not match their lines and freight, or lack either.
WITH orders AS (SELECT DISTINCT order_id FROM purchases),
l AS (
    SELECT order_id, coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS line_total
    FROM (SELECT DISTINCT order_item_id, order_id, price, freight_value FROM purchase_lines) GROUP BY order_id
),
p AS (SELECT order_id, sum(payment_value) AS paid_total FROM payments GROUP BY order_id),
j AS (
    SELECT o.order_id, l.line_total, p.paid_total,
           CASE WHEN l.line_total IS NULL THEN 'no_lines' WHEN p.paid_total IS NULL THEN 'no_payment'
                WHEN p.paid_total <> l.line_total THEN 'mismatch' END AS issue
    FROM orders o LEFT JOIN l USING (order_id) LEFT JOIN p USING (order_id)
)
SELECT order_id, CAST(line_total AS DECIMAL(38,2)) AS line_total, CAST(paid_total AS DECIMAL(38,2)) AS paid_total,
       CAST(paid_total - line_total AS DECIMAL(38,2)) AS difference, issue
FROM j WHERE issue IS NOT NULL
