-- uses: clean_days
SELECT DISTINCT city FROM clean_days WHERE city IS NOT NULL ORDER BY city
