-- uses: station_distances
SELECT * FROM station_distances WHERE distance_m <= 25000 AND list_contains(parameter_ids, 2)
