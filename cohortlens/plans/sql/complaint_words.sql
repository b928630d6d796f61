-- Reviews that hold each word, low ones and others, and the ratio of the odds.
WITH told AS (
  SELECT review_id, review_score <= 2 AS low, list_distinct(regexp_extract_all(lower(review_comment), '[\p{L}\p{M}]+')) AS words
  FROM reviews WHERE review_score IS NOT NULL AND review_comment IS NOT NULL),
totals AS (SELECT count(*) FILTER (WHERE low) AS a, count(*) FILTER (WHERE NOT low) AS b FROM told WHERE len(words) > 0),
counts AS (
  SELECT word, count(*) FILTER (WHERE low) AS low_reviews, count(*) FILTER (WHERE NOT low) AS other_reviews
  FROM (SELECT low, unnest(words) AS word FROM told) GROUP BY word)
SELECT word, low_reviews, other_reviews,
       ((low_reviews + 0.5::DOUBLE) * (b - other_reviews + 0.5::DOUBLE)) / ((other_reviews + 0.5::DOUBLE) * (a - low_reviews + 0.5::DOUBLE)) AS odds_ratio
FROM counts, totals
