-- Review scores of delivered orders per product category they contain.
WITH d AS (SELECT DISTINCT order_id FROM purchases WHERE order_status = 'delivered'),
c AS (SELECT DISTINCT order_id, product_category FROM purchase_lines WHERE order_id IN (SELECT order_id FROM d))
SELECT product_category, CAST(count(*) AS BIGINT) AS num_reviews,
       CAST((2 * CAST(sum(review_score) AS HUGEINT) * 100 + count(*)) // (2 * count(*)) AS DOUBLE) / 100.0 AS mean_score,
       CAST((2 * CAST(count(*) FILTER (WHERE review_score <= 2) AS HUGEINT) * 10000 + count(*)) // (2 * count(*)) AS DOUBLE)
           / 100.0 AS low_score_pct
FROM c JOIN reviews r USING (order_id) WHERE r.review_score IS NOT NULL GROUP BY product_category
