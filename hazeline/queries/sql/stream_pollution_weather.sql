-- uses: pollution_weather
SELECT * FROM pollution_weather
