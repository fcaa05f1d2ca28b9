-- uses: pollution_weather
SELECT weather_pollution_pattern AS pattern, count(*) AS days
FROM pollution_weather
GROUP BY 1
ORDER BY 2 DESC, 1
