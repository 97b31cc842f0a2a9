-- uses: place_transit_summary
-- Hover text for every place on the transit maps.
SELECT role, level, cohort, place, lat, lng,
  level || ' :' || place || ' | transit: ' || printf('%.1f', avg_transit) || ' | order: ' || lines AS label
FROM place_transit_summary
