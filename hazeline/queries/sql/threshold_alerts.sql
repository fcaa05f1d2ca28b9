SELECT *, lag(value) OVER (PARTITION BY city ORDER BY observed_utc) AS previous_value
FROM (
    SELECT city, observed_utc, arg_max(value, message_id) AS value
    FROM sensor_feed
    JOIN city_registry USING (location_id)
    WHERE pollutant = 'pm25' AND observed_utc IS NOT NULL AND value BETWEEN 0 AND 500
    GROUP BY 1, 2
)
QUALIFY value > 120 AND coalesce(previous_value, 0) <= 120
