-- Mean hours to answer a review request and share with a comment, per score.
WITH r AS (
    SELECT review_score, epoch_us(review_answer_timestamp) - epoch_us(review_creation_date) AS us,
           coalesce(regexp_matches(review_comment, '\S'), false) AS commented
    FROM reviews WHERE review_score IS NOT NULL AND review_answer_timestamp IS NOT NULL
),
g AS (SELECT review_score, count(*) AS n, sum(CAST(us AS HUGEINT)) AS us, count(*) FILTER (WHERE commented) AS c FROM r GROUP BY 1)
SELECT review_score, CAST(n AS BIGINT) AS num_reviews,
       CAST(sign(us) * ((2 * abs(us) * 100 + n * 3600000000) // (2 * n * 3600000000)) AS DOUBLE) / 100.0 AS mean_hours,
       CAST((2 * CAST(c AS HUGEINT) * 10000 + n) // (2 * n) AS DOUBLE) / 100.0 AS with_comment_pct
FROM g
