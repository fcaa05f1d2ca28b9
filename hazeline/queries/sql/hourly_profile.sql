SELECT city,
       hour(recorded_at)::INT AS hour_of_day,
       count(*) AS measurements,
       avg(value) AS avg_pm25,
       avg((value <= 60)::INT) AS safe_share
FROM (SELECT DISTINCT city, location_id, recorded_at, value FROM raw_air_quality)
WHERE city IS NOT NULL AND recorded_at IS NOT NULL AND value BETWEEN 0 AND 500
GROUP BY 1, 2
