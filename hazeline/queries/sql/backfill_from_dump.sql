-- uses: load_copy_text
SELECT city, location_id, recorded_at, value, line_no
FROM load_copy_text
ANTI JOIN raw_air_quality USING (city, location_id, recorded_at)
WHERE city IS NOT NULL AND location_id IS NOT NULL AND recorded_at IS NOT NULL
  AND line_no NOT IN (SELECT line_no FROM dump_lines WHERE starts_with(line_text, '-'))
QUALIFY line_no = max(line_no) OVER (PARTITION BY city, location_id, recorded_at)
