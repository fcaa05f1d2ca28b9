-- uses: pollution_weather
SELECT city, reading_date, weather_pollution_pattern FROM pollution_weather
