SELECT city, location_id, recorded_at,
       last(value ORDER BY inserted_at, id) AS value,
       last(id ORDER BY inserted_at, id) AS source_id,
       min(inserted_at) AS first_inserted_at,
       max(inserted_at) AS last_inserted_at
FROM raw_air_quality
WHERE city IS NOT NULL AND location_id IS NOT NULL AND recorded_at IS NOT NULL
GROUP BY 1, 2, 3
