-- uses: monthly_mart
-- Month-over-month changes and the slowest month.
WITH slowest AS (
  SELECT order_ym FROM monthly_mart WHERE avg_delivery IS NOT NULL ORDER BY avg_delivery DESC, order_ym LIMIT 1
)
SELECT m.order_ym, m.avg_delivery, m.avg_review,
  m.avg_delivery - lag(m.avg_delivery) OVER (ORDER BY m.order_ym) AS delivery_change,
  m.avg_review - lag(m.avg_review) OVER (ORDER BY m.order_ym) AS review_change,
  CASE WHEN m.order_ym = (SELECT order_ym FROM slowest) THEN 1 ELSE 0 END AS is_slowest
FROM monthly_mart m
