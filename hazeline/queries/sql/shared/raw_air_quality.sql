-- uses: ingest_air_quality
-- Hides the input table of this name from what follows, which thus sees the new rows as well.
FROM main.raw_air_quality UNION ALL BY NAME FROM ingest_air_quality
