WITH loaded AS (
    SELECT 'air' AS feed, city, recorded_at, inserted_at FROM raw_air_quality
    UNION ALL
    SELECT 'weather', city, recorded_at, inserted_at FROM raw_weather
), configured AS (
    SELECT city, 'air' AS feed FROM city_registry WHERE location_id IS NOT NULL
    UNION ALL
    SELECT city, 'weather' FROM city_registry WHERE weather_query IS NOT NULL
), aged AS (
    SELECT city, feed,
           max(inserted_at) AS last_loaded_at,
           max(recorded_at) AS last_recorded_at,
           floor(
               (epoch_us((SELECT max(inserted_at) FROM loaded)) - epoch_us(max(recorded_at))) / 6e7
           )::BIGINT AS age_minutes
    FROM configured
    LEFT JOIN loaded USING (city, feed)
    GROUP BY 1, 2
)
SELECT *, coalesce(age_minutes > 90, true) AS is_stale FROM aged
