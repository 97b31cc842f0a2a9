-- uses: analysis_lines
-- Fullest right-closed 100 km bin per cohort.
WITH tagged AS (
  SELECT 'all' AS cohort, distance_km FROM analysis_lines
  UNION ALL SELECT 'slow', distance_km FROM analysis_lines WHERE deliver >= 30
), counts AS (
  SELECT cohort, CAST(ceil(distance_km / 100) - 1 AS BIGINT) AS b, count(*) AS lines
  FROM tagged WHERE distance_km > 0 GROUP BY 1, 2
)
SELECT cohort, CAST(b * 100 AS INTEGER) AS bin_lo, CAST(b * 100 + 100 AS INTEGER) AS bin_hi, lines FROM (
  SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY lines DESC, b) AS rn FROM counts
) WHERE rn = 1
