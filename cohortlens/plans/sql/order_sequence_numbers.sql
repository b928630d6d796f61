-- Gap-free numbers of delivered orders by purchase time, overall and per customer.
WITH delivered AS (
    SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS ts FROM purchases
    WHERE order_status = 'delivered' AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
)
SELECT order_id, customer_id, CAST(row_number() OVER (ORDER BY ts, order_id) AS BIGINT) AS order_seq,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY ts, order_id) AS BIGINT) AS customer_order_seq
FROM delivered
