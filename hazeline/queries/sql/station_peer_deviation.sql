SELECT *, if(city_median_pm25 > 0, station_pm25 / city_median_pm25, NULL) AS ratio
FROM (
    SELECT *,
           count(*) OVER peers AS station_count,
           median(station_pm25) OVER peers AS city_median_pm25
    FROM (
        SELECT city, recorded_at::DATE AS reading_date, location_id, avg(value) AS station_pm25
        FROM raw_air_quality
        WHERE COLUMNS(*) IS NOT NULL
        GROUP BY 1, 2, 3
    )
    WINDOW peers AS (PARTITION BY city, reading_date)
)
WHERE station_count >= 3
