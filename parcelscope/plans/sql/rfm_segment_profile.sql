-- uses: customer_rfm
-- Customers, mean review, mean delivery and repeat share per R, F and M score.
SELECT axis, score, count(*) AS customers, avg(avg_review) AS avg_review, avg(avg_delivery) AS avg_delivery,
  avg(is_repeat) * 100.0 AS repeat_pct
FROM (
  SELECT 'r' AS axis, r_score AS score, avg_review, avg_delivery, is_repeat FROM customer_rfm
  UNION ALL SELECT 'f', f_score, avg_review, avg_delivery, is_repeat FROM customer_rfm
  UNION ALL SELECT 'm', m_score, avg_review, avg_delivery, is_repeat FROM customer_rfm
) GROUP BY axis, score
