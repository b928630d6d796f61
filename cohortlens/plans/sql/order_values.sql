-- Value of each delivered order that has lines.
WITH delivered AS (
    SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS ts
    FROM purchases
    WHERE order_status = 'delivered' AND customer_id IS NOT NULL
      AND order_purchase_timestamp IS NOT NULL
),
lines AS (
    SELECT DISTINCT order_item_id, order_id, product_category, price + freight_value AS line_value
    FROM purchase_lines
),
order_value AS (
    SELECT d.order_id, d.customer_id, CAST(d.ts AS DATE) AS order_date, sum(l.line_value) AS order_total
    FROM delivered d JOIN lines l USING (order_id)
    GROUP BY d.order_id, d.customer_id, d.ts
)
SELECT order_id, customer_id, order_date, CAST(order_total AS DECIMAL(38,2)) AS order_total FROM order_value
