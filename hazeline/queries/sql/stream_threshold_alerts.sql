-- uses: threshold_alerts
SELECT * FROM threshold_alerts
