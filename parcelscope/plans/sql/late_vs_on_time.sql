-- uses: order_view
-- Mean review and deliver for late and on-time orders.
SELECT is_late, count(*) AS orders, avg(review_score) AS avg_review, avg(deliver) AS avg_deliver
FROM order_view GROUP BY is_late
