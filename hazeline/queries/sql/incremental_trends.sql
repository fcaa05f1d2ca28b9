SELECT city,
       recorded_at::DATE AS reading_date,
       avg(value) AS avg_pm25,
       max(value) AS max_pm25,
       count(*) AS num_readings,
       coalesce(max(value) > 500, false) AS likely_sensor_error,
       CASE
           WHEN max(inserted_at) < TIMESTAMP '2026-07-10' THEN 'kept'
           WHEN min(inserted_at) >= TIMESTAMP '2026-07-10' THEN 'inserted'
           ELSE 'updated'
       END AS outcome
FROM raw_air_quality
GROUP BY 1, 2
