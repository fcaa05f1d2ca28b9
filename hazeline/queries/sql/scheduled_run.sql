-- uses: ingest_air_quality, ingest_weather
WITH air AS (
    SELECT city,
           recorded_at::DATE AS reading_date,
           avg(value) AS avg_pm25,
           max(value) AS max_pm25,
           count(*) AS num_readings,
           coalesce(max(value) > 500, false) AS likely_sensor_error
    FROM (FROM raw_air_quality UNION ALL BY NAME FROM ingest_air_quality)
    GROUP BY 1, 2
), weather AS (
    SELECT city, recorded_at::DATE AS reading_date, count(*) AS n
    FROM (FROM raw_weather UNION ALL BY NAME FROM ingest_weather)
    GROUP BY 1, 2
)
SELECT air.*, coalesce(n, 0) AS weather_readings
FROM air
LEFT JOIN weather USING (city, reading_date)
