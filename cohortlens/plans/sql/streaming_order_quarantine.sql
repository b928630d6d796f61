-- Every invalid purchases row, repeats included, with the first failing reason.
SELECT order_id,
       CASE WHEN customer_id IS NULL THEN 'null_customer'
            WHEN order_purchase_timestamp IS NULL THEN 'null_purchase_time'
            ELSE 'unknown_status' END AS reason
FROM purchases
WHERE customer_id IS NULL OR order_purchase_timestamp IS NULL
   OR order_status IS NULL OR order_status NOT IN
      ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')
