-- uses: clean_days, bands
SELECT city, avg_pm25, aqi_category, safe_to_exercise
FROM (
    SELECT city, round_even(round(avg(avg_pm25) * 10, 9), 0) / 10 AS avg_pm25
    FROM clean_days
    WHERE city IS NOT NULL
    GROUP BY city
)
JOIN bands ON coalesce(avg_pm25, 'inf') > low AND coalesce(avg_pm25, 'inf') <= high
ORDER BY avg_pm25 NULLS LAST, city
