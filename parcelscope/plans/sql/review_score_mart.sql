-- uses: fact_order
-- Orders, cancellations, cancelled value, revenue, mean value and mean delivery per review score.
SELECT review_score,
  count(*) AS total_order,
  CAST(sum(is_canceled) AS BIGINT) AS canceled_order,
  CAST(round(CAST(sum(is_canceled) * 100.0 / count(*) AS DECIMAL(38,10)), 2) AS DOUBLE) AS canceled_rate,
  CAST(sum(CASE WHEN is_canceled = 1 THEN CAST(order_value AS DECIMAL(18,2)) END) AS DOUBLE) AS canceled_value,
  CAST(sum(CAST(order_value AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
  CAST(round(avg(CAST(order_value AS DECIMAL(18,2))), 1) AS DOUBLE) AS avg_monetary,
  CAST(round(CAST(avg(CASE WHEN is_canceled = 0 AND transit_day > 0 THEN delivery_days END) AS DECIMAL(38,10)), 1) AS DOUBLE) AS avg_delivery
FROM fact_order WHERE review_score IS NOT NULL GROUP BY review_score
