-- uses: analysis_lines
-- One row per analysed order: first line's fields, main category, order value, delivery bin and late flag.
WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) AS rn FROM analysis_lines
  ) WHERE rn = 1
), cats AS (
  SELECT order_id, category, count(*) AS n, sum(CAST(value AS DECIMAL(18,2))) AS v
  FROM analysis_lines GROUP BY order_id, category
), main AS (
  SELECT order_id, category AS main_category FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY n DESC, v DESC, category) AS rn FROM cats
  ) WHERE rn = 1
), totals AS (
  SELECT order_id, CAST(sum(CAST(value AS DECIMAL(18,2))) AS DOUBLE) AS order_value FROM analysis_lines GROUP BY order_id
)
SELECT f.order_id, f.customer_state, f.review_score, f.delay, f.deliver, f.transit, f.preprocessing,
  m.main_category, t.order_value,
  CASE WHEN f.deliver > 0 AND f.deliver <= 10 THEN '(0,10]'
       WHEN f.deliver > 10 AND f.deliver <= 20 THEN '(10,20]'
       WHEN f.deliver > 20 AND f.deliver <= 30 THEN '(20,30]'
       WHEN f.deliver > 30 AND f.deliver <= 40 THEN '(30,40]'
       WHEN f.deliver > 40 AND f.deliver <= 50 THEN '(40,50]'
       WHEN f.deliver > 50 AND f.deliver <= 100 THEN '(50,100]' END AS deliver_bin,
  CASE WHEN f.delay > 0 THEN 1 ELSE 0 END AS is_late
FROM firsts f JOIN main m ON f.order_id = m.order_id JOIN totals t ON f.order_id = t.order_id
