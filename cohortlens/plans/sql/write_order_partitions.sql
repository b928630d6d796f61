-- Every purchases row with its purchase month ('YYYY-MM', null without a time).
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_delivered_timestamp,
       order_estimated_delivery_date, strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month
FROM purchases
