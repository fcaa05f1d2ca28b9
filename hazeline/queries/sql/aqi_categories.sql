-- uses: labelled_days
SELECT city, reading_date, avg_pm25, aqi_category, likely_sensor_error FROM labelled_days
