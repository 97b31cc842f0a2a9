-- Words of review comments with the low and other reviews that hold them.
WITH r AS (
  SELECT review_id, order_id, any_value(review_score) <= 2 AS low, any_value(review_comment_message) AS message
  FROM order_reviews WHERE review_comment_message IS NOT NULL GROUP BY review_id, order_id
), n AS (SELECT count(*) FILTER (WHERE low) AS l, count(*) FILTER (WHERE NOT low) AS r FROM r),
t AS (SELECT low, unnest(list_distinct(regexp_extract_all(lower(message), '[\p{L}\p{M}]+'))) AS term FROM r),
c AS (SELECT term, count(*) FILTER (WHERE low) AS low_reviews, count(*) FILTER (WHERE NOT low) AS other_reviews FROM t GROUP BY term)
SELECT term, low_reviews, other_reviews,
  ln((low_reviews + 0.5) / (n.l - low_reviews + 0.5)) - ln((other_reviews + 0.5) / (n.r - other_reviews + 0.5)) AS log_odds
FROM c, n
