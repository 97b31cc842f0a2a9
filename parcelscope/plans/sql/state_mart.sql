-- uses: fact_order, order_items_geo
-- People who bought in the window and sellers with any sale, counted apart and put side by side by state.
WITH people AS (
  SELECT customer_state AS state, count(DISTINCT customer_unique_id) AS n FROM fact_order GROUP BY customer_state
), shops AS (
  SELECT seller_state AS state, count(DISTINCT seller_id) AS n FROM order_items_geo GROUP BY seller_state
)
SELECT state, coalesce(people.n, 0) AS customer_cnt, coalesce(shops.n, 0) AS seller_cnt
FROM people FULL JOIN shops USING (state) WHERE state IS NOT NULL
