-- uses: analysis_lines
-- Spearman correlation: Pearson of average ranks (ties share the mean rank).
WITH p AS (SELECT distance_km AS x, transit AS y FROM analysis_lines WHERE distance_km IS NOT NULL AND transit IS NOT NULL),
r AS (
  SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
         rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM p
)
SELECT count(*) AS pairs,
  CASE WHEN count(*) >= 2 AND stddev_samp(rx) > 0 AND stddev_samp(ry) > 0
       THEN covar_samp(rx, ry) / (stddev_samp(rx) * stddev_samp(ry)) END AS spearman
FROM r
