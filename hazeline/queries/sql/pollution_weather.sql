-- uses: city_days, daily_city_weather
SELECT city, reading_date, avg_pm25, avg_temp, avg_humidity, avg_wind_speed,
       CASE
           WHEN avg_humidity > 70 AND total > 50 * n THEN 'High humidity + High pollution'
           WHEN avg_wind_speed > 5 AND total < 40 * n THEN 'High wind + Low pollution'
           ELSE 'Normal conditions'
       END AS weather_pollution_pattern
FROM city_days
JOIN daily_city_weather USING (city, reading_date)
WHERE NOT likely_sensor_error
