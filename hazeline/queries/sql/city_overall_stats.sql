-- uses: city_days
SELECT city,
       round(avg(avg_pm25)::DECIMAL(30, 10), 2)::DECIMAL(18, 2) AS overall_avg_pm25,
       max(max_pm25)::DECIMAL(18, 2) AS overall_max_pm25,
       count(*) AS days_tracked,
       bool_or(likely_sensor_error) AS ever_flagged
FROM city_days
GROUP BY city
