-- Orders with the five export times parsed; text that is not a valid 'YYYY-MM-DD HH:MM:SS' time is null.
SELECT
  order_id, customer_id, order_status,
  CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchase_ts,
  CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS approved_ts,
  CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS carrier_ts,
  CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS arrived_ts,
  CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS estimate_ts
FROM shop_orders
