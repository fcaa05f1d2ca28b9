-- uses: unflagged_city_days, city_overall_stats
SELECT stats.* EXCLUDE (ever_flagged),
       rank() OVER (ORDER BY mean DESC NULLS FIRST) AS pollution_rank
FROM (SELECT city, avg(avg_pm25)::DECIMAL(30, 10) AS mean FROM unflagged_city_days GROUP BY 1) sound
JOIN city_overall_stats stats ON stats.city IS NOT DISTINCT FROM sound.city
