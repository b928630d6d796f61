-- Review scores by how early or late the order arrived against its promise.
WITH timed AS (
    SELECT DISTINCT order_id, customer_id,
           date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_timestamp AS DATE)) AS delivery_days,
           date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_timestamp AS DATE)) AS delay_days
    FROM purchases
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
      AND order_delivered_timestamp IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
),
b AS (
    SELECT order_id, CASE WHEN delay_days < 0 THEN 'early' WHEN delay_days = 0 THEN 'on_time'
                          WHEN delay_days <= 7 THEN 'late_1_7' ELSE 'late_8_plus' END AS delay_bucket
    FROM timed
)
SELECT delay_bucket, CAST(count(*) AS BIGINT) AS num_reviews,
       CAST((2 * CAST(sum(review_score) AS HUGEINT) * 100 + count(*)) // (2 * count(*)) AS DOUBLE) / 100.0 AS mean_score,
       CAST((2 * CAST(count(*) FILTER (WHERE review_score <= 2) AS HUGEINT) * 10000 + count(*)) // (2 * count(*)) AS DOUBLE)
           / 100.0 AS low_score_pct
FROM reviews r JOIN b USING (order_id) WHERE r.review_score IS NOT NULL GROUP BY delay_bucket
