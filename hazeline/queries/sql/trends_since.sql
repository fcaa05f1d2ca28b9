-- uses: recent_days
SELECT * EXCLUDE (total, n) FROM recent_days
