-- uses: order_view
-- Orders, value, payments, late rate and review per main category.
SELECT v.main_category, count(*) AS orders, CAST(sum(CAST(v.order_value AS DECIMAL(18,2))) AS DOUBLE) AS order_value,
  CAST(coalesce(sum(p.paid), 0) AS DOUBLE) AS payment_value, avg(v.is_late) * 100.0 AS late_pct,
  avg(v.review_score) AS avg_review
FROM order_view v
LEFT JOIN (SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,2))) AS paid FROM order_payments GROUP BY 1) p
  ON v.order_id = p.order_id
GROUP BY v.main_category
