-- uses: daily_city_pm25, flagged_cities
SELECT * FROM daily_city_pm25 WHERE city NOT IN (SELECT city FROM flagged_cities)
