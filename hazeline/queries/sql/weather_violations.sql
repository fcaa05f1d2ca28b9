SELECT 'not_null_city' AS check_name, * FROM raw_weather WHERE city IS NULL
UNION ALL SELECT 'not_null_recorded_at', * FROM raw_weather WHERE recorded_at IS NULL
UNION ALL SELECT 'possible_temperature', * FROM raw_weather WHERE temperature NOT BETWEEN -90 AND 60
UNION ALL SELECT 'possible_humidity', * FROM raw_weather WHERE humidity NOT BETWEEN 0 AND 100
UNION ALL SELECT 'possible_wind_speed', * FROM raw_weather WHERE wind_speed NOT BETWEEN 0 AND 115
