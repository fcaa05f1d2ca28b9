-- Brute force: all links, then everything that each station can reach.
WITH RECURSIVE placed AS (
    FROM stations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), links AS MATERIALIZED (
    SELECT a.location_id AS here, b.location_id AS there
    FROM placed a
    JOIN placed b ON b.latitude BETWEEN a.latitude - 0.001 AND a.latitude + 0.001
    WHERE 2 * 6371008.8 * asin(sqrt(least(1,
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
          * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    ))) <= 100
), reach(origin, member) AS (
    SELECT location_id, location_id FROM stations
    UNION
    SELECT origin, there FROM reach JOIN links ON here = member
)
SELECT origin AS location_id,
       min(member) AS site_id,
       count(*) AS site_size,
       first(member ORDER BY last_seen_utc DESC NULLS LAST, member) AS freshest_location_id
FROM reach
JOIN stations ON stations.location_id = member
GROUP BY origin
