-- uses: analysis_lines, distance_histogram_by_state
-- Density of distance per buyer state at 200 even points, scaled to the rows of a 300 km bin.
WITH s AS (
  SELECT customer_state, count(*) AS n, min(distance_km) AS lo, max(distance_km) AS hi, stddev_samp(distance_km) * pow(count(*), -0.2) AS h
  FROM analysis_lines WHERE distance_km IS NOT NULL GROUP BY customer_state HAVING count(*) > 1 AND min(distance_km) < max(distance_km)
), m AS (SELECT customer_state, state_rank, sum(lines) AS m FROM distance_histogram_by_state GROUP BY ALL),
g AS (SELECT s.*, m.state_rank, m.m, CAST(i AS INTEGER) AS point, lo + i * (hi - lo) / 199 AS x FROM s JOIN m USING (customer_state), range(200) t(i))
SELECT customer_state, state_rank, point, x, any_value(m) * 300 * sum(exp(-0.5 * ((x - distance_km) / h) ** 2)) / (any_value(n) * any_value(h) * sqrt(2 * pi())) AS count_density
FROM g JOIN analysis_lines l USING (customer_state) WHERE l.distance_km IS NOT NULL
GROUP BY customer_state, state_rank, point, x
