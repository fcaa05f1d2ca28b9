-- uses: city_days
SELECT * EXCLUDE (total, n, likely_sensor_error) FROM city_days
