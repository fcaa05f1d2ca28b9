-- uses: clean_days
SELECT max(reading_date) AS last_date,
       coalesce(strftime(max(reading_date), '%d %b %Y'), '—') AS last_updated
FROM clean_days
