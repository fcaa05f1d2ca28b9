WITH measured AS (
    SELECT location_id, recorded_at, last(value ORDER BY id) AS value
    FROM raw_air_quality
    WHERE location_id IS NOT NULL AND recorded_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT location_id,
       min(recorded_at) AS started_at,
       max(recorded_at) AS ended_at,
       value,
       count(*) AS measurements
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY location_id ORDER BY recorded_at)
           - row_number() OVER (PARTITION BY location_id, value ORDER BY recorded_at) AS run
    FROM measured
)
WHERE value IS NOT NULL
GROUP BY location_id, value, run
HAVING count(*) >= 6
