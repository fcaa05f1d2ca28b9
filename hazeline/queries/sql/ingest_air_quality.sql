-- uses: ingest_all_pollutants
SELECT * EXCLUDE (pollutant, sensor_id) FROM ingest_all_pollutants WHERE pollutant = 'pm25'
