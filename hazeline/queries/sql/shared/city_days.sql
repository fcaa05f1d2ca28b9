-- The sum and count allow exact comparisons, since DuckDB divides decimals as doubles.
SELECT city,
       recorded_at::DATE AS reading_date,
       sum(value) AS total,
       count(value) AS n,
       (sum(value) * 1000000)::HUGEINT / (1000000 * nullif(count(value), 0)) AS avg_pm25,
       max(value) AS max_pm25,
       count(*) AS num_readings,
       coalesce(max(value) > 500, false) AS likely_sensor_error
FROM raw_air_quality
GROUP BY 1, 2
