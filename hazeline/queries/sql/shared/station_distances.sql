-- Brute force: every city against every station.
SELECT c.city,
       s.*,
       2 * 6371008.8 * asin(sqrt(least(1,
           pow(sin(radians(s.latitude - c.latitude) / 2), 2)
           + cos(radians(c.latitude)) * cos(radians(s.latitude))
             * pow(sin(radians(s.longitude - c.longitude) / 2), 2)
       ))) AS distance_m,
       coalesce(s.last_seen_utc >= TIMESTAMP '2026-07-07', false) AS is_active
FROM city_registry c, stations s
WHERE abs(c.latitude) <= 90 AND abs(c.longitude) <= 180
  AND abs(s.latitude) <= 90 AND abs(s.longitude) <= 180
  AND isfinite(c.latitude + c.longitude + s.latitude + s.longitude)
