-- uses: usable_days, daily_city_weather
SELECT w.*, u.avg_pm25 AS next_day_pm25
FROM daily_city_weather w
JOIN usable_days u ON u.city = w.city AND u.reading_date = w.reading_date + 1
