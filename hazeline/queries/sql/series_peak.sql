-- uses: clean_days
SELECT max(avg_pm25) AS peak_pm25, max(avg_pm25) * 1.15 AS upper_bound FROM clean_days
