-- uses: nearby_stations
SELECT city, location_id, distance_m, is_active FROM nearby_stations
