-- Every order status spelling with its count and whether it is a clean known value.
WITH o AS (SELECT DISTINCT order_id, order_status FROM purchases)
SELECT order_status, lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) AS canonical_status,
       CAST(count(*) AS BIGINT) AS num_orders,
       order_status = lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g'))
         AND lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) IN
           ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')
         AS is_canonical
FROM o GROUP BY order_status
