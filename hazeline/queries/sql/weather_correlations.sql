-- uses: pollution_weather
SELECT count(avg_wind_speed + avg_pm25) AS wind_pairs,
       round(nullif(corr(avg_wind_speed, avg_pm25), 'nan'), 2) AS wind_corr,
       count(avg_humidity + avg_pm25) AS humidity_pairs,
       round(nullif(corr(avg_humidity, avg_pm25), 'nan'), 2) AS humidity_corr
FROM pollution_weather
