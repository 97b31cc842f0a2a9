-- uses: states_by_distance, state_centroids
-- Eight buyer states farthest from their sellers.
SELECT s.customer_state, s.avg_distance_km, s.rank, c.lat, c.lng
FROM states_by_distance s LEFT JOIN state_centroids c ON s.customer_state = c.state
WHERE s.rank <= 8
