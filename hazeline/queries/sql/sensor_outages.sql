WITH silences AS (
    SELECT sensor_id,
           received_utc AS silent_since,
           lead(received_utc) OVER (PARTITION BY sensor_id ORDER BY received_utc) AS resumed_at,
           max(received_utc) OVER () AS feed_end
    FROM sensor_feed
)
SELECT sensor_id, silent_since, resumed_at,
       (epoch_us(coalesce(resumed_at, feed_end)) - epoch_us(silent_since)) // 60000000
           AS silent_minutes
FROM silences
WHERE sensor_id IS NOT NULL AND silent_since + INTERVAL 8 HOUR < coalesce(resumed_at, feed_end)
