-- uses: current_status
SELECT city, reading_date, avg_pm25, aqi_category FROM current_status
