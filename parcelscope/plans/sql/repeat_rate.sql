-- uses: customer_rfm
-- Percentage of repeat customers, two places.
SELECT CAST(round(CAST(avg(is_repeat) * 100 AS DECIMAL(38,10)), 2) AS DOUBLE) AS repeat_rate_pct FROM customer_rfm
