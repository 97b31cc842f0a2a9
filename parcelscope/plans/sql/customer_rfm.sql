-- uses: fact_order
-- Recency, frequency, first-order monetary value and NTILE(10) scores per person, delivered orders with a value.
WITH base AS (
  SELECT * FROM fact_order WHERE order_status = 'delivered' AND order_value IS NOT NULL
), agg AS (
  SELECT customer_unique_id,
    CAST(date_diff('day', CAST(max(order_purchase_ts) AS DATE), DATE '2018-06-30') AS INTEGER) AS recency,
    count(DISTINCT order_id) AS frequency,
    arg_min(order_value, (order_purchase_ts, order_id)) AS monetary,
    avg(review_score) AS avg_review,
    avg(CASE WHEN transit_day > 0 THEN delivery_days END) AS avg_delivery
  FROM base GROUP BY customer_unique_id
)
SELECT customer_unique_id, recency, frequency, monetary, avg_review, avg_delivery,
  CAST(ntile(10) OVER (ORDER BY recency DESC, customer_unique_id) AS INTEGER) AS r_score,
  CASE WHEN frequency >= 3 THEN 3 WHEN frequency = 2 THEN 2 ELSE 1 END AS f_score,
  CAST(ntile(10) OVER (ORDER BY monetary, customer_unique_id) AS INTEGER) AS m_score,
  CASE WHEN frequency >= 2 THEN 1 ELSE 0 END AS is_repeat
FROM agg
