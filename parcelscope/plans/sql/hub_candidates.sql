-- uses: analysis_lines, state_centroids
-- Buyer states ranked by distinct slow orders.
SELECT a.customer_state, a.slow_orders, a.avg_transit, a.avg_distance_km, c.lat, c.lng,
  CAST(row_number() OVER (ORDER BY a.slow_orders DESC, a.customer_state) AS INTEGER) AS rank
FROM (
  SELECT customer_state, count(DISTINCT order_id) AS slow_orders, avg(transit) AS avg_transit,
    avg(distance_km) AS avg_distance_km
  FROM analysis_lines WHERE deliver >= 30 GROUP BY customer_state
) a LEFT JOIN state_centroids c ON a.customer_state = c.state
