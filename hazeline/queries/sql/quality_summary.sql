-- uses: recent_days
SELECT count(*) AS total_readings,
       count(*) FILTER (NOT likely_sensor_error) AS clean_readings,
       count(*) FILTER (likely_sensor_error) AS flagged_readings,
       count(DISTINCT reading_date) FILTER (NOT likely_sensor_error) AS days_tracked
FROM recent_days
