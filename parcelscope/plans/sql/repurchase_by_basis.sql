-- uses: fact_order
-- Repeat and single-purchase rates of people on two bases.
WITH d AS (
  SELECT customer_unique_id, count(DISTINCT order_id) AS n FROM fact_order
  WHERE order_status = 'delivered' AND order_value IS NOT NULL GROUP BY 1
), a AS (SELECT customer_unique_id, count(DISTINCT order_id) AS n FROM fact_order GROUP BY 1),
r AS (
  SELECT 'delivered' AS basis, count(*) AS persons, count(*) FILTER (WHERE n >= 2) AS repeat_persons FROM d
  UNION ALL SELECT 'all', count(*), count(*) FILTER (WHERE n >= 2) FROM a
)
SELECT basis, persons, repeat_persons,
  CASE WHEN persons > 0 THEN repeat_persons * 100.0 / persons END AS repeat_pct,
  CASE WHEN persons > 0 THEN 100.0 - repeat_persons * 100.0 / persons END AS single_pct
FROM r
