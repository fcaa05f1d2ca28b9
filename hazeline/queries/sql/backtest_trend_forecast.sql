-- uses: usable_days
WITH tested AS (
    SELECT day.city,
           day.avg_pm25 AS actual,
           greatest(regr_intercept(past.avg_pm25, past.reading_date - day.reading_date), 0) AS trend,
           arg_max(past.avg_pm25, past.reading_date) AS naive
    FROM usable_days day
    JOIN usable_days past ON past.city = day.city AND past.reading_date < day.reading_date
    WHERE past.reading_date >= DATE '2026-06-01'
    GROUP BY day.city, day.reading_date, day.avg_pm25
    HAVING count(*) >= 4 AND max(past.reading_date) = day.reading_date - 1
)
SELECT city,
       tested_days,
       if(trend_error < 1e-6, 0, trend_error) AS trend_rmse,
       if(naive_error < 1e-6, 0, naive_error) AS naive_rmse
FROM (
    SELECT city,
           count(*) AS tested_days,
           sqrt(avg(pow(trend - actual, 2))) AS trend_error,
           sqrt(avg(pow(naive - actual, 2))) AS naive_error
    FROM tested
    GROUP BY city
)
