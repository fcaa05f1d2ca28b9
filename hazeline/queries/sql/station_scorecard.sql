SELECT r.city, r.location_id,
       min(inserted_at) AS first_loaded_at,
       max(inserted_at) AS last_loaded_at,
       count(*) AS rows_loaded,
       count(DISTINCT recorded_at) AS measurements,
       max(recorded_at) AS last_recorded_at,
       count(*) FILTER (value IS NULL) AS null_values,
       count(*) FILTER (value < 0) AS negative_values,
       count(*) FILTER (value > 500) AS faulty_values,
       count(c.city) > 0 AS is_current
FROM raw_air_quality r
LEFT JOIN city_registry c ON c.city = r.city AND c.location_id = r.location_id
WHERE r.city IS NOT NULL AND r.location_id IS NOT NULL
GROUP BY 1, 2
