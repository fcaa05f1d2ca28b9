-- uses: candidate_readings
SELECT poll_id, city, pollutant, location_id, sensor_id, value, recorded_at
FROM candidate_readings
JOIN city_registry USING (location_id)
WHERE is_freshest AND pollutant IN ('pm25', 'pm10', 'no2', 'o3')
