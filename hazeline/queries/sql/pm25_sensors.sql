-- uses: parse_station_sensors
SELECT payload_id, pos, poll_id, location_id, sensor_id FROM parse_station_sensors WHERE is_pm25
