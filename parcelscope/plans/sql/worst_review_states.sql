-- uses: order_view
-- Ten buyer states with the lowest mean review.
SELECT customer_state, orders, avg_review, CAST(rn AS INTEGER) AS rank FROM (
  SELECT customer_state, count(*) AS orders, avg(review_score) AS avg_review,
    row_number() OVER (ORDER BY avg(review_score) ASC NULLS LAST, customer_state) AS rn
  FROM order_view GROUP BY customer_state
) WHERE rn <= 10
