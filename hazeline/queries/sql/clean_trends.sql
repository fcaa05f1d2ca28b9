-- uses: clean_days
SELECT * EXCLUDE (total, n) FROM clean_days
