-- uses: order_view
-- Box-plot numbers of review score per delivery-time bin.
WITH v AS (SELECT deliver_bin, review_score AS x FROM order_view WHERE deliver_bin IS NOT NULL AND review_score IS NOT NULL),
q AS (
  SELECT deliver_bin, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS q3 FROM v GROUP BY deliver_bin
)
SELECT q.deliver_bin, q.n, q.q1, q.median, q.q3,
  min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
  max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi,
  count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN v ON q.deliver_bin = v.deliver_bin GROUP BY q.deliver_bin, q.n, q.q1, q.median, q.q3
