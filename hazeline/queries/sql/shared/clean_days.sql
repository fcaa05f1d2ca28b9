-- uses: recent_days
SELECT * FROM recent_days WHERE NOT likely_sensor_error
