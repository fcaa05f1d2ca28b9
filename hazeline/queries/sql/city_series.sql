-- uses: clean_days, day_index
SELECT city, reading_date, day_num, avg_pm25
FROM clean_days
JOIN day_index USING (city, reading_date)
ORDER BY city, reading_date
