-- uses: analysis_lines
-- Buyer states by mean transit, fastest first.
SELECT customer_state, count(*) AS lines, avg(transit) AS avg_transit,
  CAST(row_number() OVER (ORDER BY avg(transit), customer_state) AS INTEGER) AS rank
FROM analysis_lines GROUP BY customer_state
