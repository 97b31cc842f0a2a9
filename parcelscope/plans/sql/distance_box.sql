-- uses: analysis_lines
-- Box-plot numbers of distance for all rows and slow rows.
WITH v AS (
  SELECT 'all' AS cohort, distance_km AS x FROM analysis_lines WHERE distance_km IS NOT NULL
  UNION ALL SELECT 'slow', distance_km FROM analysis_lines WHERE deliver >= 30 AND distance_km IS NOT NULL
), q AS (
  SELECT cohort, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS q3 FROM v GROUP BY cohort
)
SELECT q.cohort, q.n, q.q1, q.median, q.q3,
  min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
  max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi,
  count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN v ON q.cohort = v.cohort GROUP BY q.cohort, q.n, q.q1, q.median, q.q3
