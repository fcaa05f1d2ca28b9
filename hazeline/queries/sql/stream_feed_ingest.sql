SELECT DISTINCT message_id, city, location_id, value,
       observed_utc + INTERVAL 330 MINUTE AS recorded_at
FROM sensor_feed
JOIN city_registry USING (location_id)
WHERE pollutant = 'pm25' AND unit = 'µg/m³' AND value >= 0 AND observed_utc IS NOT NULL
