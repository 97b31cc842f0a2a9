-- uses: states_by_transit, state_centroids
-- Fastest 10, fastest 6 and slowest 6 buyer states by mean transit.
SELECT l.label, s.customer_state, s.avg_transit, s.rank, c.lat, c.lng
FROM states_by_transit s
JOIN (VALUES ('fastest10'), ('fast6'), ('slow6')) l(label)
  ON (l.label = 'fastest10' AND s.rank <= 10) OR (l.label = 'fast6' AND s.rank <= 6)
  OR (l.label = 'slow6' AND s.rank > (SELECT count(*) FROM states_by_transit) - 6)
LEFT JOIN state_centroids c ON s.customer_state = c.state
