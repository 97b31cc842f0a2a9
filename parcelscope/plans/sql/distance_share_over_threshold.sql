-- uses: analysis_lines
-- Share of rows at least 100 km apart (all) and 300 km apart (slow); null distances count in the denominator.
SELECT 'all' AS cohort, 100 AS threshold_km, count(*) AS rows, count(*) FILTER (WHERE distance_km >= 100) AS at_least,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE distance_km >= 100) * 100.0 / count(*) END AS pct
FROM analysis_lines
UNION ALL
SELECT 'slow', 300, count(*), count(*) FILTER (WHERE distance_km >= 300),
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE distance_km >= 300) * 100.0 / count(*) END
FROM analysis_lines WHERE deliver >= 30
