-- uses: orders_parsed, order_items_geo
-- Order-grain fact for purchases in [2017-01-01, 2018-07-01) with a known buyer.
WITH items AS (
  SELECT order_id,
    CAST(sum(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE) AS order_value,
    max(distance_km) AS distance_km,
    arg_min(seller_state, (-price, order_item_id)) FILTER (WHERE seller_state IS NOT NULL) AS seller_state
  FROM order_items_geo GROUP BY order_id
), rv AS (
  SELECT order_id, max(review_score) AS review_score FROM order_reviews GROUP BY order_id
), base AS (
  SELECT o.*, c.customer_unique_id, c.customer_state,
    date_diff('second', o.purchase_ts, o.approved_ts) AS s_approve,
    date_diff('second', o.approved_ts, o.carrier_ts) AS s_pre,
    date_diff('second', o.carrier_ts, o.arrived_ts) AS s_transit,
    date_diff('second', o.approved_ts, o.arrived_ts) AS s_delivery,
    date_diff('day', CAST(o.estimate_ts AS DATE), CAST(o.arrived_ts AS DATE)) AS estimate_diff
  FROM orders_parsed o JOIN customers c ON o.customer_id = c.customer_id
  WHERE o.purchase_ts >= TIMESTAMP '2017-01-01 00:00:00' AND o.purchase_ts < TIMESTAMP '2018-07-01 00:00:00'
)
SELECT b.order_id, b.customer_unique_id, b.customer_state, i.seller_state, b.order_status,
  b.purchase_ts AS order_purchase_ts, strftime(b.purchase_ts, '%Y-%m') AS order_ym,
  CASE WHEN b.order_status = 'canceled' THEN 1 ELSE 0 END AS is_canceled,
  CAST(trunc(b.s_approve / 3600.0) AS BIGINT) AS approving_time_h,
  b.s_pre / 86400.0 AS preprocessing_day,
  b.s_transit / 86400.0 AS transit_day,
  b.s_delivery / 86400.0 AS delivery_days,
  CAST(b.estimate_diff AS INTEGER) AS estimate_diff,
  CASE WHEN b.estimate_diff > 0 THEN 1 ELSE 0 END AS is_late,
  CASE WHEN b.s_delivery / 86400.0 >= 30 THEN 1 ELSE 0 END AS is_prolonged,
  i.order_value, i.distance_km, rv.review_score
FROM base b LEFT JOIN items i ON b.order_id = i.order_id LEFT JOIN rv ON b.order_id = rv.order_id
