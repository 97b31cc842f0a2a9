-- uses: analysis_lines
-- Slow rows' mean transit against each distance tier's mean.
WITH t AS (
  SELECT CASE WHEN distance_km < 300 THEN 'near' WHEN distance_km <= 900 THEN 'mid'
              WHEN distance_km < 2000 THEN 'other' ELSE 'long' END AS tier, transit, deliver
  FROM analysis_lines WHERE distance_km IS NOT NULL
)
SELECT n.tier, count(t.transit) AS lines, avg(t.transit) AS avg_transit,
  count(t.transit) FILTER (WHERE t.deliver >= 30) AS slow_lines,
  avg(t.transit) FILTER (WHERE t.deliver >= 30) AS slow_avg_transit,
  avg(t.transit) FILTER (WHERE t.deliver >= 30) / avg(t.transit) AS ratio
FROM (VALUES ('near'), ('mid'), ('other'), ('long')) n(tier) LEFT JOIN t ON t.tier = n.tier
GROUP BY n.tier
