-- uses: analysis_lines
-- Rows and non-null counts per column for all rows and slow rows (types come from the table's schema).
WITH t AS (
  SELECT 'all' AS cohort, * FROM analysis_lines UNION ALL SELECT 'slow', * FROM analysis_lines WHERE deliver >= 30
), c AS (
  SELECT cohort, count(*) AS rows, count(order_id) AS order_id, count(order_item_id) AS order_item_id,
    count(customer_unique_id) AS customer_unique_id, count(customer_state) AS customer_state,
    count(customer_city) AS customer_city, count(seller_id) AS seller_id, count(seller_state) AS seller_state,
    count(seller_city) AS seller_city, count(category) AS category, count(price) AS price,
    count(freight_value) AS freight_value, count(value) AS value, count(review_score) AS review_score,
    count(delay) AS delay, count(deliver) AS deliver, count(transit) AS transit, count(preprocessing) AS preprocessing,
    count(customer_lat) AS customer_lat, count(customer_lng) AS customer_lng, count(seller_lat) AS seller_lat,
    count(seller_lng) AS seller_lng, count(distance_km) AS distance_km
  FROM t GROUP BY cohort
), u AS (
  UNPIVOT c ON order_id, order_item_id, customer_unique_id, customer_state, customer_city, seller_id, seller_state,
    seller_city, category, price, freight_value, value, review_score, delay, deliver, transit, preprocessing,
    customer_lat, customer_lng, seller_lat, seller_lng, distance_km INTO NAME column_name VALUE non_null
)
SELECT cohort, column_name,
  CASE WHEN column_name = 'order_item_id' THEN 'int'
       WHEN column_name IN ('order_id', 'customer_unique_id', 'customer_state', 'customer_city', 'seller_id',
                            'seller_state', 'seller_city', 'category') THEN 'string' ELSE 'double' END AS data_type,
  rows, non_null
FROM u
