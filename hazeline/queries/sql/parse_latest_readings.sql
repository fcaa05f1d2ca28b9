-- uses: landed_documents
SELECT payload_id, (place - 1)::INT AS pos, poll_id, location_id,
       if(json_type(reading, '$.sensorsId') IN ('BIGINT', 'UBIGINT'),
          try_cast(reading ->> '$.sensorsId' AS BIGINT), NULL) AS sensor_id,
       if(json_type(reading, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          try_cast(reading ->> '$.value' AS DECIMAL(18, 6)), NULL) AS value,
       try_cast(regexp_extract(reading ->> '$.datetime.utc', iso, 1) AS TIMESTAMP) - coalesce(
           try_cast(ltrim(regexp_extract(reading ->> '$.datetime.utc', iso, 2), '+') AS INTERVAL),
           INTERVAL 0 HOUR
       ) AS observed_utc,
       try_cast(regexp_extract(reading ->> '$.datetime.local', iso, 1) AS TIMESTAMP) AS recorded_at
FROM (
    SELECT *,
           unnest(readings) AS reading,
           generate_subscripts(readings, 1) AS place,
           '^(\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|([+-]\d\d:\d\d))?$' AS iso
    FROM (SELECT *, json_extract(doc, '$.results[*]') AS readings FROM landed_documents)
    WHERE source = 'latest'
)
