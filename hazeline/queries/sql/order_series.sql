-- uses: pollution_trends
SELECT * FROM pollution_trends ORDER BY city NULLS LAST, reading_date NULLS LAST
