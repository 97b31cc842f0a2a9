-- uses: orders_parsed
-- Items whose order went to the carrier after their shipping deadline.
SELECT order_id, order_item_id, seller_id, shipping_limit_ts, carrier_ts AS handed_over_ts, date_diff('second', shipping_limit_ts, carrier_ts) / 86400.0 AS late_days
FROM (SELECT *, TRY_CAST(shipping_limit_date AS TIMESTAMP) AS shipping_limit_ts FROM order_items) JOIN orders_parsed USING (order_id)
WHERE carrier_ts > shipping_limit_ts
