-- uses: orders_parsed
-- Items joined to order, product, translated category, buyer and seller, with mean review and durations; no filters.
SELECT o.order_id, i.order_item_id, o.order_status, o.purchase_ts,
  c.customer_unique_id, c.customer_state, c.customer_city, c.customer_zip_code_prefix,
  i.seller_id, s.seller_state, s.seller_city, s.seller_zip_code_prefix,
  t.product_category_name_english AS category, i.price, i.freight_value,
  CAST(CAST(i.price AS DECIMAL(18,2)) + CAST(i.freight_value AS DECIMAL(18,2)) AS DOUBLE) AS value,
  rv.review_score,
  date_diff('second', o.estimate_ts, o.arrived_ts) / 86400.0 AS delay,
  date_diff('second', o.purchase_ts, o.arrived_ts) / 86400.0 AS deliver,
  date_diff('second', o.carrier_ts, o.arrived_ts) / 86400.0 AS transit,
  date_diff('second', o.approved_ts, o.carrier_ts) / 86400.0 AS preprocessing
FROM orders_parsed o
JOIN order_items i ON o.order_id = i.order_id
JOIN products p ON i.product_id = p.product_id
JOIN category_translation t ON p.product_category_name = t.product_category_name
JOIN customers c ON o.customer_id = c.customer_id
JOIN sellers s ON i.seller_id = s.seller_id
LEFT JOIN (SELECT order_id, avg(review_score) AS review_score FROM order_reviews GROUP BY order_id) rv
  ON o.order_id = rv.order_id
