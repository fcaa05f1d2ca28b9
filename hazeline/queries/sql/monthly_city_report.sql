-- uses: usable_days
SELECT city,
       date_trunc('month', reading_date)::DATE AS month_start,
       count(*) AS days,
       avg(avg_pm25) AS avg_pm25,
       count(*) FILTER (total > 15 * n) AS days_over_guideline,
       count(*) FILTER (total <= 30 * n) AS good_days,
       count(*) FILTER (total > 30 * n AND total <= 60 * n) AS satisfactory_days,
       count(*) FILTER (total > 60 * n AND total <= 90 * n) AS moderate_days,
       count(*) FILTER (total > 90 * n AND total <= 120 * n) AS poor_days,
       count(*) FILTER (total > 120 * n AND total <= 250 * n) AS very_poor_days,
       count(*) FILTER (total > 250 * n) AS severe_days
FROM usable_days
GROUP BY 1, 2
