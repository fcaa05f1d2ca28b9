-- uses: labelled_days, bands
WITH once AS (
    SELECT city,
           recorded_at::DATE AS reading_date,
           count(*) AS measurements,
           (sum(value) * 1000000)::HUGEINT / (1000000 * nullif(count(value), 0)) AS mean
    FROM (
        FROM raw_air_quality
        QUALIFY id = max(id) OVER (PARTITION BY city, location_id, recorded_at)
    )
    GROUP BY 1, 2
)
SELECT city, reading_date, num_readings, measurements,
       avg_pm25 AS polled_avg_pm25,
       mean AS distinct_avg_pm25,
       polled.aqi_category <> band.aqi_category AS category_changes
FROM labelled_days polled
JOIN once USING (city, reading_date)
JOIN bands band ON coalesce(mean, 'inf') > band.low AND coalesce(mean, 'inf') <= band.high
