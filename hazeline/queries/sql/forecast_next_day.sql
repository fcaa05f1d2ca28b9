-- uses: clean_days, bands
WITH fits AS (
    SELECT city,
           max(reading_date) + 1 AS forecast_date,
           regr_intercept(avg_pm25, x) + regr_slope(avg_pm25, x) * (max(x) + 1) AS trend,
           greatest(round_even(trend * 10, 0) / 10, 0) AS predicted_pm25,
           round_even(stddev_pop(avg_pm25) * 5, 0) / 10 AS uncertainty
    FROM (SELECT *, reading_date - DATE '2026-06-01' AS x FROM clean_days WHERE n > 0)
    GROUP BY city
    HAVING count(*) >= 4
)
SELECT city, n_days, forecast_date, predicted_pm25, uncertainty, aqi_category
FROM (SELECT city, count(avg_pm25) AS n_days FROM clean_days WHERE city IS NOT NULL GROUP BY city)
LEFT JOIN fits USING (city)
LEFT JOIN bands ON predicted_pm25 > low AND predicted_pm25 <= high
