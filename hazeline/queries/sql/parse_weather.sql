-- uses: landed_documents
SELECT payload_id, poll_id, weather_query,
       try_cast(doc ->> '$.main.temp' AS DECIMAL(18, 6)) AS temperature,
       try_cast(doc ->> '$.main.humidity' AS INT) AS humidity,
       try_cast(doc ->> '$.wind.speed' AS DECIMAL(18, 6)) AS wind_speed,
       doc ->> '$.weather[0].description' AS weather_description,
       make_timestamp((try_cast(doc ->> '$.dt' AS BIGINT) + 19800) * 1000000) AS recorded_at
FROM landed_documents
WHERE source = 'weather'
  AND status_code = 200
  AND json_type(doc, '$.main.temp') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_type(doc, '$.wind.speed') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_type(doc, '$.main.humidity') IN ('NULL', 'BIGINT', 'UBIGINT')
  AND json_type(doc, '$.dt') IN ('NULL', 'BIGINT', 'UBIGINT')
  AND json_type(doc, '$.weather[0].description') IN ('NULL', 'VARCHAR')
