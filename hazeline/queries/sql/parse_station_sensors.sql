-- uses: landed_documents
SELECT payload_id, (place - 1)::INT AS pos, poll_id, location_id,
       if(json_type(sensor, '$.id') IN ('BIGINT', 'UBIGINT'),
          try_cast(sensor ->> '$.id' AS BIGINT), NULL) AS sensor_id,
       if(json_type(sensor, '$.parameter.name') = 'VARCHAR',
          sensor ->> '$.parameter.name', NULL) AS parameter_name,
       parameter_name IS NOT DISTINCT FROM 'pm25' AS is_pm25
FROM (
    SELECT *, unnest(sensors) AS sensor, generate_subscripts(sensors, 1) AS place
    FROM (SELECT *, json_extract(doc, '$.results[0].sensors[*]') AS sensors FROM landed_documents)
    WHERE source = 'station'
)
