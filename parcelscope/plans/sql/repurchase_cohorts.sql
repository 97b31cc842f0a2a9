-- uses: fact_order
-- Buyers by month and lateness of their first order, and how many ordered again in each later month.
WITH o AS (
  SELECT customer_unique_id AS person, order_ym, is_late, row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_ts, order_id) AS n
  FROM fact_order WHERE order_status = 'delivered' AND order_value IS NOT NULL
), f AS (SELECT person, order_ym AS cohort_ym, is_late AS first_is_late FROM o WHERE n = 1),
r AS (
  SELECT cohort_ym, first_is_late, date_diff('month', CAST(cohort_ym || '-01' AS DATE), CAST(order_ym || '-01' AS DATE)) AS month_offset, count(DISTINCT person) AS returned
  FROM f JOIN o USING (person) WHERE n > 1 GROUP BY ALL
), c AS (SELECT cohort_ym, first_is_late, count(*) AS persons FROM f GROUP BY ALL), g AS (
  SELECT c.*, CAST(m AS INTEGER) AS month_offset FROM c, range(18) t(m)
  WHERE m <= date_diff('month', CAST(cohort_ym || '-01' AS DATE), DATE '2018-06-01')
)
SELECT cohort_ym, first_is_late, month_offset, persons, coalesce(returned, 0) AS returned, 100.0 * coalesce(returned, 0) / persons AS returned_pct
FROM g LEFT JOIN r USING (cohort_ym, first_is_late, month_offset)
