SELECT poll_id, city, 'air' AS feed, location_id::VARCHAR AS target
FROM payloads JOIN city_registry USING (location_id)
WHERE source IN ('station', 'latest')
UNION
SELECT poll_id, city, 'weather', weather_query
FROM payloads JOIN city_registry USING (weather_query)
WHERE source = 'weather'
