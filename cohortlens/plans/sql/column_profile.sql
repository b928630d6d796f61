-- Rows, nulls and exact distinct non-null values of every column of every table.
SELECT 'buyers' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(customer_id) AS BIGINT) AS num_nulls, CAST(count(DISTINCT customer_id) AS BIGINT) AS num_distinct
FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'customer_state' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(customer_state) AS BIGINT) AS num_nulls, CAST(count(DISTINCT customer_state) AS BIGINT) AS num_distinct
FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'first_order_date' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(first_order_date) AS BIGINT) AS num_nulls, CAST(count(DISTINCT first_order_date) AS BIGINT) AS num_distinct
FROM buyers
UNION ALL
SELECT 'purchases' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(order_id) AS BIGINT) AS num_nulls, CAST(count(DISTINCT order_id) AS BIGINT) AS num_distinct
FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(customer_id) AS BIGINT) AS num_nulls, CAST(count(DISTINCT customer_id) AS BIGINT) AS num_distinct
FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'order_status' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(order_status) AS BIGINT) AS num_nulls, CAST(count(DISTINCT order_status) AS BIGINT) AS num_distinct
FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'order_purchase_timestamp' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(order_purchase_timestamp) AS BIGINT) AS num_nulls, CAST(count(DISTINCT order_purchase_timestamp) AS BIGINT) AS num_distinct
FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'order_delivered_timestamp' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(order_delivered_timestamp) AS BIGINT) AS num_nulls, CAST(count(DISTINCT order_delivered_timestamp) AS BIGINT) AS num_distinct
FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'order_estimated_delivery_date' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(order_estimated_delivery_date) AS BIGINT) AS num_nulls, CAST(count(DISTINCT order_estimated_delivery_date) AS BIGINT) AS num_distinct
FROM purchases
UNION ALL
SELECT 'purchase_lines' AS table_name, 'order_item_id' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(order_item_id) AS BIGINT) AS num_nulls, CAST(count(DISTINCT order_item_id) AS BIGINT) AS num_distinct
FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(order_id) AS BIGINT) AS num_nulls, CAST(count(DISTINCT order_id) AS BIGINT) AS num_distinct
FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'product_category' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(product_category) AS BIGINT) AS num_nulls, CAST(count(DISTINCT product_category) AS BIGINT) AS num_distinct
FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'price' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(price) AS BIGINT) AS num_nulls, CAST(count(DISTINCT price) AS BIGINT) AS num_distinct
FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'freight_value' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(freight_value) AS BIGINT) AS num_nulls, CAST(count(DISTINCT freight_value) AS BIGINT) AS num_distinct
FROM purchase_lines
UNION ALL
SELECT 'payments' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(order_id) AS BIGINT) AS num_nulls, CAST(count(DISTINCT order_id) AS BIGINT) AS num_distinct
FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_sequential' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(payment_sequential) AS BIGINT) AS num_nulls, CAST(count(DISTINCT payment_sequential) AS BIGINT) AS num_distinct
FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_type' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(payment_type) AS BIGINT) AS num_nulls, CAST(count(DISTINCT payment_type) AS BIGINT) AS num_distinct
FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_installments' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(payment_installments) AS BIGINT) AS num_nulls, CAST(count(DISTINCT payment_installments) AS BIGINT) AS num_distinct
FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_value' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(payment_value) AS BIGINT) AS num_nulls, CAST(count(DISTINCT payment_value) AS BIGINT) AS num_distinct
FROM payments
UNION ALL
SELECT 'reviews' AS table_name, 'review_id' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(review_id) AS BIGINT) AS num_nulls, CAST(count(DISTINCT review_id) AS BIGINT) AS num_distinct
FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(order_id) AS BIGINT) AS num_nulls, CAST(count(DISTINCT order_id) AS BIGINT) AS num_distinct
FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'review_score' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(review_score) AS BIGINT) AS num_nulls, CAST(count(DISTINCT review_score) AS BIGINT) AS num_distinct
FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'review_comment' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(review_comment) AS BIGINT) AS num_nulls, CAST(count(DISTINCT review_comment) AS BIGINT) AS num_distinct
FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'review_creation_date' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(review_creation_date) AS BIGINT) AS num_nulls, CAST(count(DISTINCT review_creation_date) AS BIGINT) AS num_distinct
FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'review_answer_timestamp' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(review_answer_timestamp) AS BIGINT) AS num_nulls, CAST(count(DISTINCT review_answer_timestamp) AS BIGINT) AS num_distinct
FROM reviews
