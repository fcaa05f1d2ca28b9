SELECT location_id, frozen_at,
       min(inserted_at) AS first_poll_at,
       max(inserted_at) AS last_poll_at,
       count(DISTINCT inserted_at) AS polls,
       bool_or(is_last_poll) AS is_ongoing
FROM (
    SELECT *,
           max(recorded_at) OVER (PARTITION BY location_id ORDER BY inserted_at) AS frozen_at,
           inserted_at = max(inserted_at) OVER (PARTITION BY location_id) AS is_last_poll
    FROM raw_air_quality
    WHERE location_id IS NOT NULL AND recorded_at IS NOT NULL
)
GROUP BY 1, 2
HAVING first_poll_at + INTERVAL 24 HOUR <= last_poll_at
