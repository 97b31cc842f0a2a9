-- uses: joined_lines
-- Mean durations over joined item rows before any status, window or duration filter.
SELECT avg(delay) AS mean_delay, avg(deliver) AS mean_deliver, avg(transit) AS mean_transit,
  avg(preprocessing) AS mean_preprocessing
FROM joined_lines
