-- uses: state_mart, fact_order
-- Sum of per-state buyer counts against distinct fact buyers.
SELECT s.state_sum, f.fact_cust, s.state_sum - f.fact_cust AS gap
FROM (SELECT CAST(coalesce(sum(customer_cnt), 0) AS BIGINT) AS state_sum FROM state_mart) s,
     (SELECT count(DISTINCT customer_unique_id) AS fact_cust FROM fact_order) f
