-- uses: analysis_lines
-- Per seller: orders, item rows, mean handling and transit days, late share and mean review, one count per order.
WITH pairs AS (
  SELECT seller_id, order_id, any_value(seller_state) AS seller_state, count(*) AS n,
    any_value(preprocessing) AS preprocessing, any_value(transit) AS transit, any_value(delay) AS delay,
    any_value(review_score) AS review_score
  FROM analysis_lines GROUP BY seller_id, order_id
)
SELECT seller_id, seller_state, count(*) AS orders, sum(n) AS lines, avg(preprocessing) AS avg_handling_days,
  avg(transit) AS avg_transit_days, avg(CASE WHEN delay > 0 THEN 1 ELSE 0 END) * 100.0 AS late_pct,
  avg(review_score) AS avg_review
FROM pairs GROUP BY seller_id, seller_state
