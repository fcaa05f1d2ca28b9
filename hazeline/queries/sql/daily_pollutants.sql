SELECT city,
       (observed_utc + INTERVAL 330 MINUTE)::DATE AS reading_date,
       pollutant,
       unit,
       avg(value) AS avg_value,
       max(value) AS max_value,
       count(*) AS num_readings
FROM (
    FROM sensor_feed
    WHERE pollutant IN ('pm25', 'pm10', 'no2', 'o3') AND COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id, observed_utc ORDER BY message_id DESC) = 1
)
JOIN city_registry USING (location_id)
GROUP BY 1, 2, 3, 4
