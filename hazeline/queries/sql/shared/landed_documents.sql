SELECT *,
       CASE WHEN json_valid(body) THEN body END::JSON AS doc,
       payload_id = max(payload_id) OVER (
           PARTITION BY poll_id, source, if(source = 'weather', weather_query, location_id::VARCHAR)
       ) AS is_final
FROM (SELECT DISTINCT * FROM payloads)
