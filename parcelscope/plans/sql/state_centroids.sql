-- Mean point per state text.
SELECT geolocation_state AS state, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
FROM geolocation GROUP BY geolocation_state
