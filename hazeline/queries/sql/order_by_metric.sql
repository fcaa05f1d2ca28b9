-- uses: latest_per_city
SELECT * FROM latest_per_city ORDER BY avg_pm25 DESC NULLS LAST, city
