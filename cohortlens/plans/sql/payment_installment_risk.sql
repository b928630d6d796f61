-- 90-day return rate and mean first-order paid amount by the instalment count of the first delivered order.
WITH delivered AS (
    SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS ts FROM purchases
    WHERE order_status = 'delivered' AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
numbered AS (
    SELECT *, CAST(ts AS DATE) AS d, row_number() OVER (PARTITION BY customer_id ORDER BY ts, order_id) AS seq
    FROM delivered
),
firsts AS (
    SELECT customer_id, min(d) FILTER (WHERE seq = 1) AS first_date, min(order_id) FILTER (WHERE seq = 1) AS first_order_id,
           min(d) FILTER (WHERE seq = 2) AS second_date
    FROM numbered GROUP BY customer_id
),
pay_rows AS (
    SELECT DISTINCT order_id, payment_sequential, payment_installments, payment_value FROM payments
),
pay AS (
    SELECT order_id, max(payment_installments) AS inst, sum(payment_value) AS paid FROM pay_rows GROUP BY order_id
),
tagged AS (
    SELECT p.inst, p.paid, coalesce(date_diff('day', f.first_date, f.second_date) <= 90, false) AS back
    FROM firsts f LEFT JOIN pay p ON p.order_id = f.first_order_id
    WHERE date_diff('day', f.first_date, (SELECT max(d) FROM numbered)) >= 90
),
grouped AS (
    SELECT inst, count(*) AS n, count(*) FILTER (WHERE back) AS r, sum(paid) AS paid, count(paid) AS n_paid
    FROM tagged GROUP BY inst
)
SELECT CAST(inst AS INTEGER) AS payment_installments, CAST(n AS BIGINT) AS num_eligible, CAST(r AS BIGINT) AS num_returned,
       CAST((2 * CAST(r AS HUGEINT) * 10000 + n) // (2 * n) AS DOUBLE) / 100.0 AS return_pct,
       CASE WHEN n_paid = 0 THEN NULL ELSE
         CAST(CAST(sign(paid) * ((2 * abs(CAST(paid * 100 AS HUGEINT)) + n_paid) // (2 * n_paid)) AS DECIMAL(38,0)) / 100
              AS DECIMAL(38,2)) END AS avg_first_order_paid
FROM grouped
