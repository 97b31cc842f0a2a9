-- Orders whose payments differ from items plus freight by more than 0.01.
WITH p AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,2))) AS paid FROM order_payments GROUP BY 1),
i AS (SELECT order_id, sum(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS charged FROM order_items GROUP BY 1),
b AS (
  SELECT coalesce(p.order_id, i.order_id) AS order_id, coalesce(p.paid, 0) AS paid, coalesce(i.charged, 0) AS charged
  FROM p FULL JOIN i ON p.order_id = i.order_id
)
SELECT order_id, CAST(paid AS DOUBLE) AS paid, CAST(charged AS DOUBLE) AS charged, CAST(paid - charged AS DOUBLE) AS diff
FROM b WHERE abs(paid - charged) > 0.01
