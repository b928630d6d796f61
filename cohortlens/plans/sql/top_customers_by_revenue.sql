-- The 100 customers with the highest delivered spend.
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
),
metrics AS (
    SELECT customer_id,
           CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM order_value)) AS BIGINT)
               AS recency_days,
           CAST(count(order_id) AS BIGINT) AS frequency,
           CAST(sum(order_total) AS DECIMAL(38,2)) AS monetary
    FROM order_value GROUP BY customer_id
)
SELECT customer_id, frequency, monetary,
       CAST(row_number() OVER (ORDER BY monetary DESC NULLS LAST, customer_id) AS BIGINT) AS revenue_rank
FROM metrics
ORDER BY monetary DESC NULLS LAST, customer_id
LIMIT 100
