-- uses: place_transit_summary
-- Marker size and per-layer colour range of the transit maps.
SELECT role, level, cohort, place, lat, lng, lines / 50.0 AS marker_size, avg_transit,
  min(avg_transit) OVER (PARTITION BY role, level, cohort) AS color_lo,
  avg(avg_transit) OVER (PARTITION BY role, level, cohort) AS color_hi
FROM place_transit_summary
