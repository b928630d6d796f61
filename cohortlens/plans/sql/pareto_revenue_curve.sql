-- Revenue share of the top 10%, 20%, ... of customers by spend.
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
),
ranked AS (
    SELECT coalesce(monetary, 0) AS m,
           row_number() OVER (ORDER BY coalesce(monetary, 0) DESC, customer_id) AS r
    FROM metrics
),
n AS (SELECT count(*) AS n, sum(m) AS total FROM ranked),
d AS (SELECT CAST(k AS INTEGER) AS customer_decile FROM range(1, 11) AS t(k)),
cum AS (
    SELECT d.customer_decile, (n.n * d.customer_decile + 9) // 10 AS kept, n.total,
           (SELECT coalesce(sum(m), 0) FROM ranked WHERE r <= (n.n * d.customer_decile + 9) // 10) AS rev
    FROM d, n
)
SELECT customer_decile, CAST(kept AS BIGINT) AS num_customers, CAST(rev AS DECIMAL(38,2)) AS cumulative_revenue,
       CASE WHEN total = 0 OR total IS NULL THEN NULL ELSE
         CAST((2 * CAST(rev * 100 AS HUGEINT) * 1000 + CAST(total * 100 AS HUGEINT))
              // (2 * CAST(total * 100 AS HUGEINT)) AS DOUBLE) / 10.0 END AS pct_of_revenue
FROM cum
