-- uses: usable_days
SELECT city,
       min(reading_date) AS start_date,
       max(reading_date) AS end_date,
       count(*) AS days,
       max(avg_pm25) AS peak_pm25,
       avg(avg_pm25) AS avg_pm25,
       max(reading_date) = max(last_date) AS is_ongoing
FROM (
    SELECT *, reading_date - row_number() OVER (PARTITION BY city ORDER BY reading_date)::INT AS run
    FROM usable_days
    WHERE total > 120 * n
)
JOIN (SELECT city, max(reading_date) AS last_date FROM usable_days GROUP BY city) USING (city)
GROUP BY city, run
