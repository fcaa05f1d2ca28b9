-- uses: stage_air_quality
SELECT 'city' AS null_column, * FROM stage_air_quality WHERE city IS NULL
UNION ALL SELECT 'pm25_value', * FROM stage_air_quality WHERE pm25_value IS NULL
UNION ALL SELECT 'recorded_at', * FROM stage_air_quality WHERE recorded_at IS NULL
