-- Orders whose buyer id matches no buyer record.
SELECT count(*) AS orphan_orders FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
