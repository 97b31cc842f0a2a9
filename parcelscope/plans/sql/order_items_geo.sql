-- uses: zip_distance
-- Every item whose seller and buyer are known, with the distance between them where both have coordinates.
WITH bought AS (
  SELECT order_id, customer_zip_code_prefix AS buyer_zip FROM shop_orders JOIN customers USING (customer_id)
), sold AS (
  SELECT *, seller_zip_code_prefix AS seller_zip FROM order_items JOIN sellers USING (seller_id)
)
SELECT order_id, order_item_id, seller_id, seller_state, price, freight_value, km AS distance_km
FROM sold JOIN bought USING (order_id) LEFT JOIN zip_distance USING (seller_zip, buyer_zip)
