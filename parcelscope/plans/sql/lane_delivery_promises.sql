-- uses: fact_order, orders_parsed
-- Per month and lane, the days that nine in ten earlier arrivals needed at most, and how the month's orders compare.
WITH d AS (
  SELECT f.order_ym, f.seller_state, f.customer_state, strftime(o.arrived_ts, '%Y-%m') AS arrived_ym,
    date_diff('day', CAST(o.purchase_ts AS DATE), CAST(o.arrived_ts AS DATE)) AS taken,
    date_diff('day', CAST(o.purchase_ts AS DATE), CAST(o.estimate_ts AS DATE)) AS promised
  FROM fact_order f JOIN orders_parsed o USING (order_id)
  WHERE f.order_status = 'delivered' AND f.seller_state IS NOT NULL AND o.arrived_ts IS NOT NULL AND o.estimate_ts IS NOT NULL
), m AS (SELECT DISTINCT order_ym, seller_state, customer_state FROM d), h AS (
  SELECT m.*, count(d.taken) AS history_orders, CAST(quantile_disc(d.taken, 0.9) AS INTEGER) AS suggested_days
  FROM m LEFT JOIN d ON d.seller_state = m.seller_state AND d.customer_state = m.customer_state AND d.arrived_ym < m.order_ym
  GROUP BY ALL
)
SELECT h.order_ym, h.seller_state, h.customer_state, h.history_orders, h.suggested_days, count(*) AS orders, avg(promised) AS avg_promised,
  count(*) FILTER (WHERE taken > promised) AS late_orders,
  CASE WHEN h.suggested_days IS NOT NULL THEN count(*) FILTER (WHERE taken > h.suggested_days) END AS late_if_suggested
FROM h JOIN d USING (order_ym, seller_state, customer_state)
GROUP BY h.order_ym, h.seller_state, h.customer_state, h.history_orders, h.suggested_days
