-- uses: recent_days, latest_per_city, pollution_weather
SELECT city,
       count(*) FILTER (NOT likely_sensor_error) AS clean_days,
       count(*) FILTER (likely_sensor_error) AS flagged_days,
       latest.reading_date AS latest_date,
       latest.avg_pm25 AS latest_pm25,
       avg(days.avg_pm25) FILTER (NOT likely_sensor_error) AS avg_pm25,
       coalesce(any_value(weather.days), 0) AS weather_days
FROM recent_days days
JOIN latest_per_city latest USING (city)
LEFT JOIN (SELECT city, count(*) AS days FROM pollution_weather GROUP BY city) weather USING (city)
GROUP BY city, latest.reading_date, latest.avg_pm25
