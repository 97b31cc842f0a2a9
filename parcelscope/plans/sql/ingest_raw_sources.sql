-- Per export: rows read, loaded and quarantined (missing key or unparsable purchase), and bad time cells among loaded rows.
SELECT 'shop_orders' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT ((order_id IS NULL OR trim(order_id) = '') OR (NOT coalesce((regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false)))) AS rows_loaded,
  count(*) FILTER (WHERE (order_id IS NULL OR trim(order_id) = '') OR (NOT coalesce((regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false))) AS rows_quarantined,
  CAST(coalesce(sum(CASE WHEN order_purchase_timestamp IS NOT NULL AND order_purchase_timestamp <> '' AND NOT coalesce((regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false) THEN 1 ELSE 0 END + CASE WHEN order_approved_at IS NOT NULL AND order_approved_at <> '' AND NOT coalesce((regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false) THEN 1 ELSE 0 END + CASE WHEN order_delivered_carrier_date IS NOT NULL AND order_delivered_carrier_date <> '' AND NOT coalesce((regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false) THEN 1 ELSE 0 END + CASE WHEN order_delivered_customer_date IS NOT NULL AND order_delivered_customer_date <> '' AND NOT coalesce((regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false) THEN 1 ELSE 0 END + CASE WHEN order_estimated_delivery_date IS NOT NULL AND order_estimated_delivery_date <> '' AND NOT coalesce((regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false) THEN 1 ELSE 0 END) FILTER (WHERE NOT ((order_id IS NULL OR trim(order_id) = '') OR (NOT coalesce((regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false)))), 0) AS BIGINT) AS bad_time_values
FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT ((order_id IS NULL OR trim(order_id) = ''))) AS rows_loaded,
  count(*) FILTER (WHERE (order_id IS NULL OR trim(order_id) = '')) AS rows_quarantined,
  CAST(coalesce(sum(CASE WHEN shipping_limit_date IS NOT NULL AND shipping_limit_date <> '' AND NOT coalesce((regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false) THEN 1 ELSE 0 END) FILTER (WHERE NOT ((order_id IS NULL OR trim(order_id) = ''))), 0) AS BIGINT) AS bad_time_values
FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT ((order_id IS NULL OR trim(order_id) = ''))) AS rows_loaded,
  count(*) FILTER (WHERE (order_id IS NULL OR trim(order_id) = '')) AS rows_quarantined,
  CAST(coalesce(sum(0) FILTER (WHERE NOT ((order_id IS NULL OR trim(order_id) = ''))), 0) AS BIGINT) AS bad_time_values
FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT ((order_id IS NULL OR trim(order_id) = ''))) AS rows_loaded,
  count(*) FILTER (WHERE (order_id IS NULL OR trim(order_id) = '')) AS rows_quarantined,
  CAST(coalesce(sum(CASE WHEN review_creation_date IS NOT NULL AND review_creation_date <> '' AND NOT coalesce((regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false) THEN 1 ELSE 0 END + CASE WHEN review_answer_timestamp IS NOT NULL AND review_answer_timestamp <> '' AND NOT coalesce((regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false) THEN 1 ELSE 0 END) FILTER (WHERE NOT ((order_id IS NULL OR trim(order_id) = ''))), 0) AS BIGINT) AS bad_time_values
FROM order_reviews
UNION ALL
SELECT 'customers' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT ((customer_id IS NULL OR trim(customer_id) = ''))) AS rows_loaded,
  count(*) FILTER (WHERE (customer_id IS NULL OR trim(customer_id) = '')) AS rows_quarantined,
  CAST(coalesce(sum(0) FILTER (WHERE NOT ((customer_id IS NULL OR trim(customer_id) = ''))), 0) AS BIGINT) AS bad_time_values
FROM customers
UNION ALL
SELECT 'sellers' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT ((seller_id IS NULL OR trim(seller_id) = ''))) AS rows_loaded,
  count(*) FILTER (WHERE (seller_id IS NULL OR trim(seller_id) = '')) AS rows_quarantined,
  CAST(coalesce(sum(0) FILTER (WHERE NOT ((seller_id IS NULL OR trim(seller_id) = ''))), 0) AS BIGINT) AS bad_time_values
FROM sellers
UNION ALL
SELECT 'products' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT ((product_id IS NULL OR trim(product_id) = ''))) AS rows_loaded,
  count(*) FILTER (WHERE (product_id IS NULL OR trim(product_id) = '')) AS rows_quarantined,
  CAST(coalesce(sum(0) FILTER (WHERE NOT ((product_id IS NULL OR trim(product_id) = ''))), 0) AS BIGINT) AS bad_time_values
FROM products
UNION ALL
SELECT 'category_translation' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT ((product_category_name IS NULL OR trim(product_category_name) = ''))) AS rows_loaded,
  count(*) FILTER (WHERE (product_category_name IS NULL OR trim(product_category_name) = '')) AS rows_quarantined,
  CAST(coalesce(sum(0) FILTER (WHERE NOT ((product_category_name IS NULL OR trim(product_category_name) = ''))), 0) AS BIGINT) AS bad_time_values
FROM category_translation
UNION ALL
SELECT 'geolocation' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT ((geolocation_zip_code_prefix IS NULL))) AS rows_loaded,
  count(*) FILTER (WHERE (geolocation_zip_code_prefix IS NULL)) AS rows_quarantined,
  CAST(coalesce(sum(0) FILTER (WHERE NOT ((geolocation_zip_code_prefix IS NULL))), 0) AS BIGINT) AS bad_time_values
FROM geolocation
