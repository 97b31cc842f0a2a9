-- uses: analysis_lines, states_by_distance
-- Per buyer state, all its rows counted in the slow cohort's 300 km left-closed bins.
WITH top AS (
  SELECT CAST(ceil(max(distance_km) / 300) AS BIGINT) AS nb FROM analysis_lines WHERE deliver >= 30
), bins AS (SELECT s.customer_state, s.rank AS state_rank, b, top.nb FROM states_by_distance s, top, range(top.nb) r(b) WHERE top.nb > 0)
SELECT bins.customer_state, bins.state_rank, CAST(b * 300 AS INTEGER) AS bin_lo, CAST(b * 300 + 300 AS INTEGER) AS bin_hi,
  count(l.distance_km) AS lines
FROM bins LEFT JOIN analysis_lines l ON l.customer_state = bins.customer_state
  AND l.distance_km >= b * 300 AND (l.distance_km < b * 300 + 300 OR (b = bins.nb - 1 AND l.distance_km <= b * 300 + 300))
GROUP BY bins.customer_state, bins.state_rank, b
