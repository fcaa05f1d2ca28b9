-- uses: latest_per_city, bands
SELECT city, reading_date, avg_pm25, aqi_category, aqi_color, advice
FROM latest_per_city
JOIN bands ON coalesce(avg_pm25, 'inf') > low AND coalesce(avg_pm25, 'inf') <= high
