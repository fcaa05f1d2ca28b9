-- uses: labelled_days
SELECT city, reading_date, avg_pm25, aqi_category, aqi_color, advice
FROM labelled_days
WHERE reading_date >= DATE '2026-06-01' AND NOT likely_sensor_error
