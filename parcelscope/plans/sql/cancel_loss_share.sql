-- uses: review_score_mart
-- Each score's share of all cancelled value.
SELECT review_score, canceled_value,
  CASE WHEN (SELECT sum(canceled_value) FROM review_score_mart) <> 0
       THEN canceled_value * 100.0 / (SELECT sum(canceled_value) FROM review_score_mart) END AS share_pct
FROM review_score_mart
