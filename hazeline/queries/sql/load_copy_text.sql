-- uses: dump_fields
SELECT line_no, whole[1] AS id, words[2] AS city, whole[3] AS location_id, number[4] AS value,
       moment[5] AS recorded_at, moment[6] AS inserted_at
FROM dump_fields
WHERE is_null = [id IS NULL, city IS NULL, location_id IS NULL, value IS NULL,
                 recorded_at IS NULL, inserted_at IS NULL]
