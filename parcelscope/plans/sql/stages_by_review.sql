-- uses: analysis_lines
-- Item-weighted mean stage durations per mean review score.
SELECT review_score, count(*) AS lines, avg(deliver) AS avg_deliver, avg(preprocessing) AS avg_preprocessing,
  avg(transit) AS avg_transit
FROM analysis_lines WHERE review_score IS NOT NULL GROUP BY review_score
