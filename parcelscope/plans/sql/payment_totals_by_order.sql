-- One row per order with payment rows, total, voucher part, most installments and distinct types.
SELECT order_id, count(*) AS payment_rows,
  CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) AS payment_value,
  CAST(coalesce(sum(CAST(payment_value AS DECIMAL(18,2))) FILTER (WHERE payment_type = 'voucher'), 0) AS DOUBLE) AS voucher_value,
  max(payment_installments) AS max_installments, count(DISTINCT payment_type) AS payment_types
FROM order_payments GROUP BY order_id
