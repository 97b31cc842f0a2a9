-- uses: order_view
-- Reviews, comments and mean comment length per score and per delivery-time bin.
WITH r AS (
  SELECT order_id, CAST(any_value(review_score) AS VARCHAR) AS score, any_value(review_comment_message) AS m
  FROM order_reviews GROUP BY review_id, order_id
), v AS (
  SELECT 'score' AS axis, score AS value, m FROM r
  UNION ALL SELECT 'deliver_bin', deliver_bin, m FROM r JOIN order_view USING (order_id) WHERE deliver_bin IS NOT NULL
), w AS (SELECT axis, value, CASE WHEN trim(m, chr(32) || chr(9) || chr(13) || chr(10)) <> '' THEN length(m) END AS n FROM v)
SELECT axis, value, count(*) AS reviews, count(n) AS comments, 100.0 * count(n) / count(*) AS comment_pct, avg(n) AS avg_length
FROM w GROUP BY axis, value
