-- uses: city_days
SELECT * EXCLUDE (total, n) FROM city_days
