SELECT * RENAME (value AS pm25_value)
FROM (
    SELECT 'not_null_city' AS check_name, * FROM raw_air_quality WHERE city IS NULL
    UNION ALL SELECT 'not_null_pm25_value', * FROM raw_air_quality WHERE value IS NULL
    UNION ALL SELECT 'not_null_recorded_at', * FROM raw_air_quality WHERE recorded_at IS NULL
    UNION ALL SELECT 'no_negative_pm25', * FROM raw_air_quality WHERE value < 0
)
