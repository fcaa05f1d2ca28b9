-- uses: city_days
SELECT *
FROM city_days
WHERE city IS NOT NULL AND reading_date IS NOT NULL AND n > 0 AND NOT likely_sensor_error
