SELECT source,
       date_trunc('hour', fetched_at) AS hour_start,
       count(*) AS requests,
       count(*) FILTER (status_code = 200) AS succeeded,
       count(*) FILTER (status_code = 429) AS rate_limited,
       count(*) FILTER (status_code IS NULL) AS timed_out,
       count(*) FILTER (status_code NOT IN (200, 429)) AS failed,
       count(*) FILTER (attempt > 1) AS retries
FROM (
    SELECT *,
           row_number() OVER (
               PARTITION BY poll_id, source, location_id, weather_query ORDER BY payload_id
           ) AS attempt
    FROM (SELECT DISTINCT * FROM payloads)
)
GROUP BY 1, 2
