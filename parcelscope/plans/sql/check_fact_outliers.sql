-- uses: fact_order
-- Fact rows with transit <= 0, null purchase time and null approval.
SELECT count(*) FILTER (WHERE transit_day <= 0) AS bad_transit,
  count(*) FILTER (WHERE order_purchase_ts IS NULL) AS null_purchase_ts,
  count(*) FILTER (WHERE approving_time_h IS NULL) AS null_approval
FROM fact_order
