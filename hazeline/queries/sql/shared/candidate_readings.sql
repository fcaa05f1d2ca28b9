-- uses: landed_documents, parse_station_sensors, parse_latest_readings
SELECT r.*,
       s.parameter_name AS pollutant,
       row_number() OVER (
           PARTITION BY r.poll_id, r.location_id, s.parameter_name ORDER BY observed_utc DESC, pos
       ) = 1 AS is_freshest
FROM parse_latest_readings r
JOIN (
    SELECT DISTINCT poll_id, location_id, sensor_id, parameter_name
    FROM parse_station_sensors
    WHERE payload_id IN (SELECT payload_id FROM landed_documents WHERE is_final)
) s USING (poll_id, location_id, sensor_id)
WHERE r.payload_id IN (SELECT payload_id FROM landed_documents WHERE is_final)
  AND observed_utc IS NOT NULL
  AND recorded_at IS NOT NULL
