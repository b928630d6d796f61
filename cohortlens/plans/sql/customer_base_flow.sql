-- Customers active (an order in the last 90 days) at the ends of each month and the one before.
WITH orders AS (
  SELECT DISTINCT customer_id, CAST(order_purchase_timestamp AS DATE) AS day
  FROM purchases
  WHERE order_status = 'delivered' AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
firsts AS (SELECT customer_id, strftime(min(day), '%Y-%m') AS cohort_month FROM orders GROUP BY customer_id),
months AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end, CAST(m AS DATE) - 1 AS month_before
  FROM (SELECT unnest(generate_series(date_trunc('month', min(day)), date_trunc('month', max(day)), INTERVAL 1 MONTH)) AS m FROM orders)),
states AS (
  SELECT month_end, customer_id, max(CASE WHEN day <= month_end AND day >= month_end - 90 THEN 1 ELSE 0 END) AS closing,
         max(CASE WHEN day <= month_before AND day >= month_before - 90 THEN 1 ELSE 0 END) AS opening
  FROM months JOIN orders ON day <= month_end AND day >= month_before - 90
  GROUP BY month_end, customer_id)
SELECT strftime(month_end, '%Y-%m') AS month,
       CAST(sum(opening) AS BIGINT) AS opening_active,
       count(CASE WHEN cohort_month = strftime(month_end, '%Y-%m') THEN 1 END) AS new_customers,
       count(CASE WHEN closing = 1 AND opening = 0 AND cohort_month <> strftime(month_end, '%Y-%m') THEN 1 END) AS won_back,
       count(CASE WHEN closing = 0 AND opening = 1 THEN 1 END) AS lapsed,
       CAST(sum(closing) AS BIGINT) AS closing_active
FROM states JOIN firsts USING (customer_id)
GROUP BY month_end
HAVING sum(opening) + sum(closing) > 0
