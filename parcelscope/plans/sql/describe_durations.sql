-- uses: analysis_lines
-- Count, mean, sample deviation, min, interpolated quartiles and max per measure.
WITH long AS (
  UNPIVOT (SELECT order_id, order_item_id, CAST(delay AS DOUBLE) AS delay, CAST(deliver AS DOUBLE) AS deliver,
    CAST(transit AS DOUBLE) AS transit, CAST(preprocessing AS DOUBLE) AS preprocessing, CAST(price AS DOUBLE) AS price,
    CAST(freight_value AS DOUBLE) AS freight_value, CAST(value AS DOUBLE) AS value,
    CAST(review_score AS DOUBLE) AS review_score, CAST(distance_km AS DOUBLE) AS distance_km FROM analysis_lines)
  ON delay, deliver, transit, preprocessing, price, freight_value, value, review_score, distance_km
  INTO NAME measure VALUE v
)
SELECT m.measure, count(l.v) AS count, avg(l.v) AS mean, stddev_samp(l.v) AS std, min(l.v) AS min,
  quantile_cont(l.v, 0.25) AS q25, quantile_cont(l.v, 0.5) AS q50, quantile_cont(l.v, 0.75) AS q75, max(l.v) AS max
FROM (VALUES ('delay'), ('deliver'), ('transit'), ('preprocessing'), ('price'), ('freight_value'), ('value'),
             ('review_score'), ('distance_km')) m(measure)
LEFT JOIN long l ON l.measure = m.measure
GROUP BY m.measure
