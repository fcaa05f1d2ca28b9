-- uses: ingest_air_quality, ingest_weather
SELECT 'air' AS feed, * FROM ingest_air_quality
UNION ALL BY NAME
SELECT 'weather' AS feed, * FROM ingest_weather
