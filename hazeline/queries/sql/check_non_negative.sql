-- uses: stage_air_quality
SELECT * FROM stage_air_quality WHERE pm25_value < 0
