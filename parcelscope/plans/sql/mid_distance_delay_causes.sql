-- uses: analysis_lines, orders_parsed
-- Item rows at 300 to 900 km and slow ones among them, per value of four factors, against the overall slow share.
WITH mid AS (
  SELECT l.*, strftime(o.carrier_ts, '%Y-%m-%d') AS handed FROM analysis_lines l JOIN orders_parsed o USING (order_id)
  WHERE l.distance_km BETWEEN 300 AND 900
), p AS (SELECT avg(CASE WHEN deliver >= 30 THEN 1.0 ELSE 0.0 END) AS p FROM mid), v AS (
  SELECT 'seller' AS factor, seller_id AS value, deliver FROM mid
  UNION ALL SELECT 'category', category, deliver FROM mid
  UNION ALL SELECT 'lane', seller_state || '>' || customer_state, deliver FROM mid
  UNION ALL SELECT 'handover_date', handed, deliver FROM mid
), c AS (SELECT factor, value, count(*) AS lines, count(*) FILTER (WHERE deliver >= 30) AS slow_lines FROM v GROUP BY factor, value)
SELECT factor, value, lines, slow_lines, slow_lines - lines * p AS excess,
  CASE WHEN p > 0 AND p < 1 THEN (slow_lines - lines * p) / sqrt(lines * p * (1 - p)) END AS z_score
FROM c, p
