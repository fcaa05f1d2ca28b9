-- uses: city_days, city_ranking, pollution_weather
SELECT 'stg_air_quality' AS model, count(*) AS row_count, count(DISTINCT city) AS cities
FROM raw_air_quality
UNION ALL SELECT 'int_daily_city_pm25', count(*), count(DISTINCT city) FROM city_days
UNION ALL SELECT 'mart_city_pollution_trends', count(*), count(DISTINCT city) FROM city_days
UNION ALL SELECT 'mart_aqi_categories', count(*), count(DISTINCT city) FROM city_days
UNION ALL SELECT 'mart_city_ranking', count(*), count(DISTINCT city) FROM city_ranking
UNION ALL
SELECT 'mart_pollution_weather_correlation', count(*), count(DISTINCT city) FROM pollution_weather
