-- Buyers with first_order_date set to the earliest purchase time of any status; customers only in orders added.
WITH o AS (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS ts FROM purchases
           WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
f AS (SELECT customer_id, min(ts) AS first_ts FROM o GROUP BY 1)
SELECT coalesce(b.customer_id, f.customer_id) AS customer_id, b.customer_state,
       coalesce(f.first_ts, b.first_order_date) AS first_order_date
FROM buyers b FULL OUTER JOIN f ON b.customer_id = f.customer_id
