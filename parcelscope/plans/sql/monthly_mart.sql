-- uses: fact_order
-- Mean review of uncancelled orders, mean delivery and cancelled revenue per purchase month.
SELECT order_ym,
  CAST(round(CAST(avg(CASE WHEN is_canceled = 0 THEN review_score END) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_review,
  CAST(round(CAST(avg(CASE WHEN is_canceled = 0 AND transit_day > 0 THEN delivery_days END) AS DECIMAL(38,10)), 1) AS DOUBLE) AS avg_delivery,
  CAST(sum(CASE WHEN is_canceled = 1 THEN CAST(order_value AS DECIMAL(18,2)) END) AS DOUBLE) AS canceled_revenue
FROM fact_order GROUP BY order_ym
