-- uses: city_days
SELECT * FROM city_days WHERE reading_date >= DATE '2026-06-01'
