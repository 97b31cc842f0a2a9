-- uses: analysis_lines
-- Item rows and mean transit per role, level, cohort and place, with state or city centroids.
WITH tagged AS (
  SELECT *, 'all' AS cohort FROM analysis_lines
  UNION ALL SELECT *, 'slow' AS cohort FROM analysis_lines WHERE deliver >= 30
), places AS (
  SELECT 'customer' AS role, 'state' AS level, cohort, customer_state AS place, transit FROM tagged
  UNION ALL SELECT 'customer', 'city', cohort, customer_city, transit FROM tagged
  UNION ALL SELECT 'seller', 'state', cohort, seller_state, transit FROM tagged
  UNION ALL SELECT 'seller', 'city', cohort, seller_city, transit FROM tagged
), points AS (
  SELECT 'state' AS level, geolocation_state AS place, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM geolocation GROUP BY geolocation_state
  UNION ALL
  SELECT 'city', geolocation_city, avg(geolocation_lat), avg(geolocation_lng) FROM geolocation GROUP BY geolocation_city
)
SELECT p.role, p.level, p.cohort, p.place, g.lat, g.lng, count(*) AS lines, avg(p.transit) AS avg_transit
FROM places p JOIN points g ON p.level = g.level AND p.place = g.place
GROUP BY p.role, p.level, p.cohort, p.place, g.lat, g.lng
