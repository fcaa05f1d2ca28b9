-- uses: pollution_weather
SELECT count(*) AS observations,
       count(DISTINCT city) AS cities,
       round_even(round(avg(avg_wind_speed) * 10, 9), 0) / 10 AS avg_wind_speed,
       round_even(round(avg(avg_humidity), 9), 0) AS avg_humidity,
       max(avg_pm25) AS peak_pm25,
       max(avg_pm25) * 1.15 AS upper_bound
FROM pollution_weather
