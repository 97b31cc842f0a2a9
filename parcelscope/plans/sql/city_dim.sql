-- Cities with their spellings, buyers, sellers and mean point, from all three tables that name one.
WITH a AS (
  SELECT customer_state AS state, customer_city AS typed, customer_unique_id AS buyer, 0 AS seller, NULL::DOUBLE AS lat, NULL::DOUBLE AS lng FROM customers
  UNION ALL SELECT seller_state, seller_city, NULL, 1, NULL, NULL FROM sellers
  UNION ALL SELECT geolocation_state, geolocation_city, NULL, 0, geolocation_lat, geolocation_lng FROM geolocation
), c AS (SELECT *, trim(regexp_replace(strip_accents(lower(split_part(typed, '/', 1))), '\s+', ' ', 'g')) AS city FROM a)
SELECT state, city, count(DISTINCT typed) AS spellings, count(DISTINCT buyer) AS buyers, sum(seller)::BIGINT AS sellers, avg(lat) AS lat, avg(lng) AS lng
FROM c WHERE city <> '' GROUP BY state, city
