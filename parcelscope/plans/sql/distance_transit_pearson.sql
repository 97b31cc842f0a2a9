-- uses: analysis_lines
-- Pearson correlation of distance and transit over complete pairs.
SELECT count(*) AS pairs,
  CASE WHEN count(*) >= 2 AND stddev_samp(distance_km) > 0 AND stddev_samp(transit) > 0
       THEN covar_samp(distance_km, transit) / (stddev_samp(distance_km) * stddev_samp(transit)) END AS pearson
FROM analysis_lines WHERE distance_km IS NOT NULL AND transit IS NOT NULL
