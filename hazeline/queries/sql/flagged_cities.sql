SELECT city,
       count(*) AS faulty_rows,
       count(DISTINCT [recorded_at::DATE]) AS flagged_days,
       min(recorded_at::DATE) AS first_flagged,
       max(recorded_at::DATE) AS last_flagged,
       max(value) AS max_pm25
FROM raw_air_quality
WHERE value > 500
GROUP BY city
