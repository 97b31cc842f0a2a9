-- uses: orders_parsed
-- Orders, deliveries and cancellations per purchase month, all months, any status.
SELECT strftime(purchase_ts, '%Y-%m') AS order_ym, count(*) AS orders,
  count(*) FILTER (WHERE order_status = 'delivered') AS delivered,
  count(*) FILTER (WHERE order_status = 'canceled') AS canceled
FROM orders_parsed WHERE purchase_ts IS NOT NULL GROUP BY 1
