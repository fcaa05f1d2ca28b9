-- uses: city_days, bands
SELECT *
FROM city_days
JOIN bands ON coalesce(avg_pm25, 'inf') > low AND coalesce(avg_pm25, 'inf') <= high
