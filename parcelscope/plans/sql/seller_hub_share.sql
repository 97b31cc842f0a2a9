-- uses: analysis_lines
-- Per seller, its share of item rows and of slow rows, and mean delivery days with and without it.
WITH t AS (SELECT count(*) AS n, count(*) FILTER (WHERE deliver >= 30) AS slow, sum(deliver) AS days FROM analysis_lines)
SELECT seller_id, any_value(seller_state) AS seller_state, count(*) AS lines, 100.0 * count(*) / t.n AS line_pct,
  count(*) FILTER (WHERE deliver >= 30) AS slow_lines,
  100.0 * count(*) FILTER (WHERE deliver >= 30) / nullif(t.slow, 0) AS slow_pct,
  avg(deliver) AS avg_deliver, (t.days - sum(deliver)) / nullif(t.n - count(*), 0) AS others_avg_deliver
FROM analysis_lines, t GROUP BY seller_id, t.n, t.slow, t.days
