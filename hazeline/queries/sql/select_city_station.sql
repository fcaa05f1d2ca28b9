-- uses: nearby_stations
SELECT city,
       coalesce(len(ids), 0) AS candidates,
       ids[1] AS primary_location_id,
       ids[2] AS backup_location_id,
       coalesce(ids[1] = location_id, false) AS keeps_current
FROM city_registry
LEFT JOIN (
    SELECT city, list(location_id ORDER BY last_seen_utc DESC, location_id) AS ids
    FROM nearby_stations
    WHERE is_active
    GROUP BY city
) USING (city)
