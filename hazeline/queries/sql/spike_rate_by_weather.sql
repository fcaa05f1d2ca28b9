-- uses: next_day_pairs
SELECT avg_wind_speed > 5 AS is_windy,
       avg_humidity > 70 AS is_humid,
       count(*) AS pairs,
       count(*) FILTER (next_day_pm25 > 120) AS spikes,
       spikes / pairs AS spike_rate,
       avg(next_day_pm25) AS next_day_pm25
FROM next_day_pairs
WHERE avg_wind_speed IS NOT NULL AND avg_humidity IS NOT NULL
GROUP BY 1, 2
