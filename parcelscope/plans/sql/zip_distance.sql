-- uses: geo_zip
-- Kilometres between each seller zip and buyer zip that trade, from the chord between their points on the unit sphere.
WITH points AS (
  SELECT zip, cos(radians(lat)) * cos(radians(lng)) AS x, cos(radians(lat)) * sin(radians(lng)) AS y, sin(radians(lat)) AS z FROM geo_zip
), lanes AS (
  SELECT DISTINCT seller_zip_code_prefix AS seller_zip, customer_zip_code_prefix AS buyer_zip
  FROM order_items JOIN sellers USING (seller_id) JOIN shop_orders USING (order_id) JOIN customers USING (customer_id)
)
SELECT seller_zip, buyer_zip, 12742 * asin(least(1.0, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2) / 2)) AS km
FROM lanes JOIN points a ON a.zip = seller_zip JOIN points b ON b.zip = buyer_zip
