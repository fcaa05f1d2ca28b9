-- uses: ingest_air_quality
SELECT * FROM ingest_air_quality
