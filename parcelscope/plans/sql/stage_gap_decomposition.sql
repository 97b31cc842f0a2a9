-- uses: fact_order
-- Stage means at scores 1 and 5 and each stage's share of the delivery gap.
WITH d AS (SELECT * FROM fact_order WHERE is_canceled = 0 AND transit_day > 0),
s AS (
  SELECT 'preprocessing_day' AS stage, avg(preprocessing_day) FILTER (WHERE review_score = 1) AS mean_low,
    avg(preprocessing_day) FILTER (WHERE review_score = 5) AS mean_high FROM d
  UNION ALL SELECT 'transit_day', avg(transit_day) FILTER (WHERE review_score = 1),
    avg(transit_day) FILTER (WHERE review_score = 5) FROM d
  UNION ALL SELECT 'delivery_days', avg(delivery_days) FILTER (WHERE review_score = 1),
    avg(delivery_days) FILTER (WHERE review_score = 5) FROM d
), t AS (SELECT mean_low - mean_high AS total FROM s WHERE stage = 'delivery_days')
SELECT stage, mean_low, mean_high, mean_low - mean_high AS gap,
  CASE WHEN t.total <> 0 THEN (mean_low - mean_high) * 100.0 / t.total END AS share_pct
FROM s, t
