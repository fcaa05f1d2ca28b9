-- uses: sensor_outages
SELECT * FROM sensor_outages
