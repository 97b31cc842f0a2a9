-- uses: joined_lines, geo_zip, zip_distance
-- Delivered orders purchased 2017-01-01 .. 2018-06-30 23:59:59 with valid durations, plus zip points and distance.
SELECT j.order_id, j.order_item_id, j.customer_unique_id, j.customer_state, j.customer_city,
  j.seller_id, j.seller_state, j.seller_city, j.category, j.price, j.freight_value, j.value,
  j.review_score, j.delay, j.deliver, j.transit, j.preprocessing,
  cg.lat AS customer_lat, cg.lng AS customer_lng, sg.lat AS seller_lat, sg.lng AS seller_lng,
  d.km AS distance_km
FROM joined_lines j
LEFT JOIN geo_zip cg ON j.customer_zip_code_prefix = cg.zip
LEFT JOIN geo_zip sg ON j.seller_zip_code_prefix = sg.zip
LEFT JOIN zip_distance d ON d.seller_zip = j.seller_zip_code_prefix AND d.buyer_zip = j.customer_zip_code_prefix
WHERE j.order_status = 'delivered'
  AND j.purchase_ts >= TIMESTAMP '2017-01-01 00:00:00' AND j.purchase_ts <= TIMESTAMP '2018-06-30 23:59:59'
  AND j.deliver IS NOT NULL AND j.transit >= 0 AND j.preprocessing >= 0
