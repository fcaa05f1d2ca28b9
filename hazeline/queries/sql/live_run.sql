-- uses: raw_air_quality, raw_weather, pollution_trends, pollution_weather
SELECT pollution_trends.*, avg_temp, avg_humidity, avg_wind_speed, weather_pollution_pattern
FROM pollution_trends
LEFT JOIN pollution_weather USING (city, reading_date)
