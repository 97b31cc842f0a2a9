-- uses: fact_order
-- Orders, deliveries and reviews for each of the 18 window months.
SELECT strftime(m.d, '%Y-%m') AS order_ym, count(f.order_id) AS orders,
  count(f.order_id) FILTER (WHERE f.order_status = 'delivered') AS delivered,
  count(f.review_score) AS reviewed
FROM (SELECT unnest(generate_series(DATE '2017-01-01', DATE '2018-06-01', INTERVAL 1 MONTH)) AS d) m
LEFT JOIN fact_order f ON f.order_ym = strftime(m.d, '%Y-%m')
GROUP BY 1
