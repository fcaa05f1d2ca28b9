-- uses: warehouse_round_trip
SELECT table_name,
       recorded_at::DATE AS reading_date,
       count(*) AS row_count,
       count(DISTINCT city) AS cities,
       min(id) AS min_id,
       max(id) AS max_id,
       max(inserted_at) AS last_inserted_at
FROM warehouse_round_trip
GROUP BY 1, 2
