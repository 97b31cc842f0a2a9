-- uses: analysis_lines
-- Box-plot numbers of transit per buyer state.
WITH q AS (
  SELECT customer_state, count(transit) AS n, quantile_cont(transit, 0.25) AS q1, quantile_cont(transit, 0.5) AS median,
    quantile_cont(transit, 0.75) AS q3 FROM analysis_lines WHERE transit IS NOT NULL GROUP BY customer_state
)
SELECT q.customer_state, q.n, q.q1, q.median, q.q3,
  min(l.transit) FILTER (WHERE l.transit >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
  max(l.transit) FILTER (WHERE l.transit <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi,
  count(*) FILTER (WHERE l.transit < q.q1 - 1.5 * (q.q3 - q.q1) OR l.transit > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN analysis_lines l ON q.customer_state = l.customer_state AND l.transit IS NOT NULL
GROUP BY q.customer_state, q.n, q.q1, q.median, q.q3
