SELECT a.id, a.city, a.value, a.recorded_at,
       w.id AS weather_id, w.temperature, w.humidity, w.wind_speed
FROM raw_air_quality a
LEFT JOIN raw_weather w
    ON w.city = a.city AND w.recorded_at BETWEEN a.recorded_at - INTERVAL 3 HOUR AND a.recorded_at
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY w.recorded_at DESC, w.id DESC) = 1
