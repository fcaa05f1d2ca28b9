-- uses: station_distances
SELECT c.city, c.location_id, s.last_seen_utc, d.distance_m,
       CASE
           WHEN s.location_id IS NULL THEN 'not_in_catalog'
           WHEN list_contains(s.parameter_ids, 2) IS NOT TRUE THEN 'no_pm25'
           WHEN (s.last_seen_utc >= TIMESTAMP '2026-07-07') IS NOT TRUE THEN 'stale'
           WHEN d.distance_m IS NULL THEN 'no_coordinates'
           WHEN d.distance_m > 25000 THEN 'too_far'
           ELSE 'ok'
       END AS finding
FROM city_registry c
LEFT JOIN stations s ON s.location_id = c.location_id
LEFT JOIN station_distances d ON d.city = c.city AND d.location_id = c.location_id
WHERE c.location_id IS NOT NULL
