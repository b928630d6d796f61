-- Expected payment of every order in the line table: its distinct lines' price plus freight.
SELECT order_id, CAST(sum(price + freight_value) AS DECIMAL(38,2)) AS payment_value
FROM (SELECT DISTINCT order_item_id, order_id, price, freight_value FROM purchase_lines)
GROUP BY order_id
