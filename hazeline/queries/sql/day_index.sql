-- uses: clean_days
SELECT city,
       reading_date,
       (reading_date - min(reading_date) OVER (PARTITION BY city))::INT AS day_num
FROM clean_days
