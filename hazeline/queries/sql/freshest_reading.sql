-- uses: candidate_readings
SELECT poll_id, location_id, sensor_id, value, observed_utc, recorded_at
FROM candidate_readings
WHERE pollutant = 'pm25' AND is_freshest
