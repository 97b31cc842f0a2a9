-- uses: order_view
-- Mean review per delivery-time bin, all six bins.
WITH bins(deliver_bin, bin_lo, bin_hi) AS (
  VALUES ('(0,10]', 0, 10), ('(10,20]', 10, 20), ('(20,30]', 20, 30), ('(30,40]', 30, 40), ('(40,50]', 40, 50), ('(50,100]', 50, 100)
)
SELECT b.deliver_bin, b.bin_lo, b.bin_hi, count(v.order_id) AS orders, avg(v.review_score) AS avg_review
FROM bins b LEFT JOIN order_view v ON v.deliver_bin = b.deliver_bin
GROUP BY b.deliver_bin, b.bin_lo, b.bin_hi
