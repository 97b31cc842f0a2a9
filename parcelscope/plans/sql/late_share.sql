-- uses: order_view
-- Orders, late orders and late percentage of the order view.
SELECT count(*) AS orders, count(*) FILTER (WHERE is_late = 1) AS late_orders,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE is_late = 1) * 100.0 / count(*) END AS late_pct
FROM order_view
