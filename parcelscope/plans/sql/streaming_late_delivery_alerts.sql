-- uses: orders_parsed
-- One alert per order arriving after its promised date.
SELECT order_id, customer_id, estimate_ts AS estimated_ts, arrived_ts,
  date_diff('second', estimate_ts, arrived_ts) / 86400.0 AS late_days
FROM orders_parsed WHERE arrived_ts IS NOT NULL AND estimate_ts IS NOT NULL AND arrived_ts > estimate_ts
