-- uses: analysis_lines
-- Right-closed 100 km bin counts up to each cohort's largest distance, empty bins kept.
WITH v AS (
  SELECT 'all' AS cohort, distance_km AS x FROM analysis_lines WHERE distance_km IS NOT NULL
  UNION ALL SELECT 'slow', distance_km FROM analysis_lines WHERE deliver >= 30 AND distance_km IS NOT NULL
), tops AS (SELECT cohort, CAST(ceil(max(x) / 100) AS BIGINT) AS nb FROM v GROUP BY cohort),
bins AS (SELECT cohort, b FROM tops, range(nb) r(b) WHERE nb > 0)
SELECT bins.cohort, CAST(b * 100 AS INTEGER) AS bin_lo, CAST(b * 100 + 100 AS INTEGER) AS bin_hi, count(v.x) AS lines
FROM bins LEFT JOIN v ON v.cohort = bins.cohort AND v.x > b * 100 AND v.x <= b * 100 + 100
GROUP BY bins.cohort, b
