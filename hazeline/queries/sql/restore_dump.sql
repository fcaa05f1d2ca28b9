-- uses: dump_fields, load_copy_text
WITH weather AS (
    SELECT line_no, whole[1] AS id, words[2] AS city, number[3] AS temperature,
           try_cast(whole[4] AS INT) AS humidity, number[5] AS wind_speed,
           words[6] AS weather_description, moment[7] AS recorded_at, moment[8] AS inserted_at
    FROM dump_fields
    WHERE is_null = [id IS NULL, city IS NULL, temperature IS NULL, humidity IS NULL,
                     wind_speed IS NULL, weather_description IS NULL, recorded_at IS NULL,
                     inserted_at IS NULL]
)
SELECT line_no, table_name, id, city, location_id, value, temperature, humidity, wind_speed,
       weather_description, recorded_at, inserted_at
FROM (
    SELECT 'raw_air_quality' AS table_name, * FROM load_copy_text
    UNION ALL BY NAME
    SELECT 'raw_weather' AS table_name, * FROM weather
)
