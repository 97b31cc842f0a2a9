-- uses: analysis_lines
-- Median distance per cohort, rounded half to even.
SELECT 'all' AS cohort, round_even(quantile_cont(distance_km, 0.5), 0) AS median_km FROM analysis_lines
UNION ALL
SELECT 'slow', round_even(quantile_cont(distance_km, 0.5), 0) FROM analysis_lines WHERE deliver >= 30
