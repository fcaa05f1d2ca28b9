-- uses: landed_documents
WITH newest AS (
    SELECT location_id, arg_max(json_extract(doc, '$.results[0]'), payload_id) AS result
    FROM landed_documents
    WHERE source = 'station'
      AND location_id IS NOT NULL
      AND json_type(doc, '$.results[0].sensors') = 'ARRAY'
    GROUP BY location_id
)
SELECT location_id,
       if(json_type(result, '$.name') = 'VARCHAR', result ->> '$.name', name) AS name,
       coalesce(try_cast(json_extract(result, '$.coordinates.latitude')::VARCHAR AS DOUBLE),
                latitude) AS latitude,
       coalesce(try_cast(json_extract(result, '$.coordinates.longitude')::VARCHAR AS DOUBLE),
                longitude) AS longitude,
       coalesce(list_sort(list_distinct([
           try_cast(id::VARCHAR AS INT)
           FOR id IN json_extract(result, '$.sensors[*].parameter.id')
           IF json_type(id) IN ('BIGINT', 'UBIGINT')
       ])), parameter_ids) AS parameter_ids,
       greatest(try_cast(result ->> '$.datetimeLast.utc' AS TIMESTAMP),
                last_seen_utc) AS last_seen_utc,
       CASE WHEN result IS NULL THEN 'kept' WHEN listed THEN 'updated' ELSE 'inserted' END AS outcome
FROM (SELECT *, true AS listed FROM stations)
FULL JOIN newest USING (location_id)
