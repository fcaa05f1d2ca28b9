-- uses: landed_documents, parse_weather
SELECT poll_id, city, temperature, humidity, wind_speed, weather_description, recorded_at
FROM parse_weather
JOIN city_registry USING (weather_query)
WHERE payload_id IN (SELECT payload_id FROM landed_documents WHERE is_final)
