WITH period AS (
    SELECT max(inserted_at)::DATE AS last_date FROM raw_air_quality
), readings AS (
    SELECT *, recorded_at::DATE AS reading_date
    FROM raw_air_quality, period
    WHERE city IS NOT NULL
      AND value IS NOT NULL
      AND recorded_at::DATE BETWEEN DATE '2026-06-01' AND last_date
), calendar AS (
    SELECT city,
           unnest(generate_series(min(reading_date), max(last_date), INTERVAL 1 DAY))::DATE
               AS reading_date
    FROM readings
    GROUP BY city
)
SELECT city, reading_date,
       count(DISTINCT hour(recorded_at))::INT AS hours_covered,
       count(DISTINCT location_id) AS station_count
FROM calendar
LEFT JOIN readings USING (city, reading_date)
GROUP BY 1, 2
