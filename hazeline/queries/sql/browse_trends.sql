-- uses: trends_since
SELECT *, row_number() OVER (ORDER BY reading_date DESC, city NULLS LAST) AS row_no
FROM trends_since
ORDER BY row_no
