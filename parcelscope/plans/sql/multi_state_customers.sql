-- uses: fact_order
-- People seen in more than one buyer state.
SELECT customer_unique_id, count(DISTINCT customer_state) AS state_cnt, count(*) AS orders
FROM fact_order GROUP BY customer_unique_id HAVING count(DISTINCT customer_state) > 1
