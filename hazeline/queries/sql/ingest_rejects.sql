-- uses: landed_documents, attach_city, pm25_sensors, ingest_air_quality, ingest_weather
WITH final AS (SELECT * FROM landed_documents WHERE is_final)
SELECT asked.poll_id, city, feed,
       CASE
           WHEN json_type(s.doc, '$.results[0].sensors') IS DISTINCT FROM 'ARRAY' THEN 'malformed'
           WHEN s.payload_id NOT IN (SELECT payload_id FROM pm25_sensors) THEN 'no_pm25_sensor'
           WHEN json_type(l.doc, '$.results') IS DISTINCT FROM 'ARRAY' THEN 'malformed'
           ELSE 'no_reading'
       END AS reason,
       NULL::VARCHAR AS detail
FROM (FROM attach_city ANTI JOIN ingest_air_quality USING (poll_id, city) WHERE feed = 'air') asked
LEFT JOIN final s
    ON s.source = 'station' AND s.poll_id = asked.poll_id AND s.location_id::VARCHAR = target
LEFT JOIN final l
    ON l.source = 'latest' AND l.poll_id = asked.poll_id AND l.location_id::VARCHAR = target
UNION ALL
SELECT asked.poll_id, city, feed,
       if(status_code = 200, 'malformed', 'api_error'),
       if(status_code = 200, NULL, coalesce(doc ->> '$.message', 'unknown error'))
FROM (FROM attach_city ANTI JOIN ingest_weather USING (poll_id, city) WHERE feed = 'weather') asked
JOIN final w ON w.source = 'weather' AND w.poll_id = asked.poll_id AND w.weather_query = target
