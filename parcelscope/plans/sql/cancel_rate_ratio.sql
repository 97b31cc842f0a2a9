-- uses: fact_order
-- Cancel rate and delivery per score as multiples of score 5's.
WITH per AS (
  SELECT review_score, sum(is_canceled) * 1.0 / count(*) AS cancel_rate,
    avg(CASE WHEN is_canceled = 0 AND transit_day > 0 THEN delivery_days END) AS avg_delivery
  FROM fact_order WHERE review_score IS NOT NULL GROUP BY review_score
), base AS (SELECT max(cancel_rate) AS br, max(avg_delivery) AS bd FROM per WHERE review_score = 5)
SELECT p.review_score, p.cancel_rate, CASE WHEN b.br <> 0 THEN p.cancel_rate / b.br END AS rate_ratio,
  p.avg_delivery, CASE WHEN b.bd <> 0 THEN p.avg_delivery / b.bd END AS delivery_ratio
FROM per p LEFT JOIN base b ON true
