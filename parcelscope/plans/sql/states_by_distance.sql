-- uses: analysis_lines
-- Buyer states by mean distance, farthest first.
SELECT customer_state, count(*) AS lines, avg(distance_km) AS avg_distance_km,
  CAST(row_number() OVER (ORDER BY avg(distance_km) DESC NULLS LAST, customer_state) AS INTEGER) AS rank
FROM analysis_lines GROUP BY customer_state
