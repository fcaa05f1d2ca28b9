SELECT r.city, inserted_at, r.location_id, value, recorded_at,
       count(DISTINCT r.location_id) OVER poll AS usable_stations,
       r.location_id IS DISTINCT FROM c.location_id AS failed_over
FROM raw_air_quality r
LEFT JOIN city_registry c ON c.city = r.city
WHERE r.city IS NOT NULL
  AND r.location_id IS NOT NULL
  AND recorded_at IS NOT NULL
  AND value BETWEEN 0 AND 500
WINDOW poll AS (PARTITION BY r.city, inserted_at)
QUALIFY row_number() OVER (poll ORDER BY recorded_at DESC, failed_over, r.location_id, id DESC) = 1
