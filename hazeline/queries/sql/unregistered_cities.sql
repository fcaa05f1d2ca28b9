-- Folding by hand agrees with the Unicode collation for Latin letters and their accents.
WITH folded AS (
    SELECT city, lower(strip_accents(regexp_replace(city, '[\s\p{Z}]', '', 'g'))) AS loosely
    FROM (SELECT city FROM raw_air_quality UNION SELECT city FROM city_registry)
), unambiguous AS (
    SELECT loosely, min(city) AS likely_city
    FROM folded
    JOIN city_registry USING (city)
    GROUP BY loosely
    HAVING count(*) = 1
)
SELECT city,
       count(*) AS rows_loaded,
       min(inserted_at) AS first_loaded_at,
       max(inserted_at) AS last_loaded_at,
       likely_city
FROM raw_air_quality
JOIN folded USING (city)
LEFT JOIN unambiguous USING (loosely)
WHERE city NOT IN (SELECT city FROM city_registry)
GROUP BY city, likely_city
