-- uses: parse_latest_readings
SELECT *, (epoch_us(station_last_utc) - epoch_us(last_observed_utc)) // 86400000000 AS days_behind
FROM (
    SELECT location_id,
           sensor_id,
           max(observed_utc) AS last_observed_utc,
           max(max(observed_utc)) OVER (PARTITION BY location_id) AS station_last_utc
    FROM parse_latest_readings
    WHERE location_id IS NOT NULL AND sensor_id IS NOT NULL
    GROUP BY 1, 2
)
WHERE last_observed_utc + INTERVAL 720 HOUR < station_last_utc
