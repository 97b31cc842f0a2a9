-- uses: analysis_lines
-- Left-closed histograms (last bin closed): 100 km for all rows, 300 km for slow rows.
WITH v AS (
  SELECT 'all' AS cohort, 100 AS width, distance_km AS x FROM analysis_lines WHERE distance_km IS NOT NULL
  UNION ALL SELECT 'slow', 300, distance_km FROM analysis_lines WHERE deliver >= 30 AND distance_km IS NOT NULL
), tops AS (SELECT cohort, width, CAST(ceil(max(x) / width) AS BIGINT) AS nb FROM v GROUP BY cohort, width),
bins AS (SELECT cohort, width, nb, b FROM tops, range(nb) r(b) WHERE nb > 0)
SELECT bins.cohort, CAST(bins.width AS INTEGER) AS width, CAST(b * bins.width AS INTEGER) AS bin_lo,
  CAST((b + 1) * bins.width AS INTEGER) AS bin_hi, count(v.x) AS lines
FROM bins LEFT JOIN v ON v.cohort = bins.cohort
  AND v.x >= b * bins.width AND (v.x < (b + 1) * bins.width OR (b = nb - 1 AND v.x <= (b + 1) * bins.width))
GROUP BY bins.cohort, bins.width, b
