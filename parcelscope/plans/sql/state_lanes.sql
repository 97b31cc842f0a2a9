-- uses: analysis_lines
-- Seller-state to buyer-state lanes.
SELECT seller_state, customer_state, count(*) AS lines, count(DISTINCT order_id) AS orders,
  avg(distance_km) AS avg_distance_km, avg(transit) AS avg_transit,
  count(*) FILTER (WHERE deliver >= 30) * 100.0 / count(*) AS slow_pct
FROM analysis_lines GROUP BY seller_state, customer_state
