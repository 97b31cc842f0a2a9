-- uses: fact_order
-- The fact's streamed columns once every order, item and review has arrived.
SELECT order_id, customer_unique_id, order_status, order_ym, transit_day, delivery_days, is_late, is_prolonged,
  order_value, distance_km, review_score
FROM fact_order
