-- Mean point per city text (name alone).
SELECT geolocation_city AS city, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
FROM geolocation GROUP BY geolocation_city
