-- uses: fact_order
-- Rows and distinct order ids of the fact.
SELECT count(*) AS rows_cnt, count(DISTINCT order_id) AS pk_cnt FROM fact_order
