-- uses: clean_days
SELECT city,
       max(reading_date) AS reading_date,
       last(avg_pm25 ORDER BY reading_date) FILTER (n > 0) AS avg_pm25,
       max(reading_date) FILTER (n > 0) AS level_date
FROM clean_days
WHERE city IS NOT NULL
GROUP BY city
