-- uses: next_day_pairs
SELECT city,
       count(*) AS pairs,
       if(count(avg_wind_speed) >= 3,
          nullif(corr(avg_wind_speed, next_day_pm25), 'nan'), NULL) AS wind_corr,
       if(count(avg_humidity) >= 3,
          nullif(corr(avg_humidity, next_day_pm25), 'nan'), NULL) AS humidity_corr,
       if(count(avg_temp) >= 3, nullif(corr(avg_temp, next_day_pm25), 'nan'), NULL) AS temp_corr
FROM next_day_pairs
GROUP BY ROLLUP (city)
