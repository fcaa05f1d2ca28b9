SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 AS gap_minutes
FROM (
    SELECT city,
           lag(inserted_at) OVER (PARTITION BY city ORDER BY inserted_at) AS gap_start,
           inserted_at AS gap_end
    FROM raw_air_quality
    WHERE city IS NOT NULL
)
WHERE gap_start + INTERVAL 90 MINUTE < gap_end
