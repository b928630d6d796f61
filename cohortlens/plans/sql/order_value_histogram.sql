-- Delivered order values in bins of 50, everything from 1000 in the last bin, no total in a null bin.
WITH delivered AS (
    SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS ts FROM purchases
    WHERE order_status = 'delivered' AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
lines AS (SELECT DISTINCT order_item_id, order_id, price + freight_value AS v FROM purchase_lines),
ov AS (SELECT d.order_id, sum(l.v) AS total FROM delivered d JOIN lines l USING (order_id) GROUP BY d.order_id),
b AS (SELECT CASE WHEN total IS NOT NULL THEN CAST(least(floor(total / 50) * 50, 1000) AS INTEGER) END AS bin_start FROM ov),
g AS (SELECT bin_start, count(*) AS n FROM b GROUP BY 1)
SELECT bin_start, CAST(n AS BIGINT) AS num_orders,
       CAST((2 * CAST(n AS HUGEINT) * 10000 + (SELECT sum(n) FROM g)) // (2 * (SELECT sum(n) FROM g)) AS DOUBLE) / 100.0
           AS pct_of_orders
FROM g
