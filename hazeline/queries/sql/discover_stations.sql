-- uses: nearby_stations
SELECT city, location_id, name, last_seen_utc, distance_m,
       row_number() OVER (PARTITION BY city ORDER BY distance_m, location_id)::INT AS station_rank
FROM nearby_stations
QUALIFY station_rank <= 20
