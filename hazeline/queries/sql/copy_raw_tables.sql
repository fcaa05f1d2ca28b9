SELECT 'raw_air_quality' AS table_name,
       count(*) AS rows_copied,
       count(*) AS distinct_ids,
       count(DISTINCT (city, location_id, value, recorded_at)) AS distinct_rows,
       sum(value) AS value_sum,
       min(recorded_at) AS first_recorded_at,
       max(recorded_at) AS last_recorded_at
FROM raw_air_quality
UNION ALL
SELECT 'raw_weather', count(*), count(*),
       count(DISTINCT (city, temperature, humidity, wind_speed, weather_description, recorded_at)),
       sum(temperature), min(recorded_at), max(recorded_at)
FROM raw_weather
