-- uses: usable_days
SELECT day.city, day.reading_date, day.avg_pm25,
       count(*) FILTER (day.reading_date - past.reading_date < 7) AS days_7,
       avg(past.avg_pm25) FILTER (day.reading_date - past.reading_date < 7) AS avg_7,
       count(*) AS days_30,
       avg(past.avg_pm25) AS avg_30
FROM usable_days day
JOIN usable_days past
    ON past.city = day.city AND day.reading_date - past.reading_date BETWEEN 0 AND 29
GROUP BY 1, 2, 3
