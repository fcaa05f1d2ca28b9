SELECT DISTINCT message_id, location_id,
       CASE
           WHEN location_id IS NULL OR sensor_id IS NULL OR pollutant IS NULL
               OR value IS NULL OR unit IS NULL OR observed_utc IS NULL THEN 'missing_field'
           WHEN location_id NOT IN (SELECT location_id FROM stations) THEN 'unknown_station'
           WHEN pollutant NOT IN ('pm25', 'pm10', 'no2', 'o3', 'so2', 'co') THEN 'unknown_pollutant'
           WHEN NOT (unit = 'µg/m³' OR unit = 'ppb' AND pollutant NOT LIKE 'pm%') THEN 'bad_unit'
           WHEN value < 0 THEN 'negative_value'
           WHEN observed_utc > received_utc THEN 'future_time'
           ELSE 'ok'
       END AS verdict
FROM sensor_feed
