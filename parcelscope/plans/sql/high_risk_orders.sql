-- uses: orders_parsed
-- Orders promised more than 30 calendar days after purchase.
SELECT order_id, customer_id, purchase_ts AS order_purchase_ts, estimate_ts AS estimated_ts,
  CAST(date_diff('day', CAST(purchase_ts AS DATE), CAST(estimate_ts AS DATE)) AS INTEGER) AS promised_days
FROM orders_parsed WHERE date_diff('day', CAST(purchase_ts AS DATE), CAST(estimate_ts AS DATE)) > 30
