-- Ten smallest order ids with more than one item row.
SELECT order_id, count(*) AS item_cnt FROM order_items GROUP BY order_id HAVING count(*) > 1
ORDER BY order_id LIMIT 10
