-- uses: warehouse_round_trip
WITH spelled AS (
    SELECT table_name, id, location_id, humidity,
           [replace(replace(replace(replace(t, '\', '\\'), chr(9), '\t'), chr(10), '\n'),
                    chr(13), '\r')
            FOR t IN [city, weather_description]] AS texts,
           [regexp_replace(d::VARCHAR, '(\.\d+?)0*$', '\1')
            FOR d IN [value, temperature, wind_speed]] AS decimals,
           [recorded_at::VARCHAR, inserted_at::VARCHAR] AS times
    FROM warehouse_round_trip
)
SELECT table_name, id, array_to_string([coalesce(f, '\N') FOR f IN fields], chr(9)) AS line_text
FROM (
    SELECT *,
           [id::VARCHAR, texts[1]] || if(
               table_name = 'raw_air_quality',
               [location_id::VARCHAR, decimals[1]],
               [decimals[2], humidity::VARCHAR, decimals[3], texts[2]]
           ) || times AS fields
    FROM spelled
)
