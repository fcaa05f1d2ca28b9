-- uses: quality_violations
SELECT check_name, count(id) AS failures, count(id) = 0 AS passed
FROM unnest([
    'not_null_city', 'not_null_pm25_value', 'not_null_recorded_at', 'no_negative_pm25',
    'flag_consistency'
]) AS checks(check_name)
LEFT JOIN quality_violations USING (check_name)
GROUP BY check_name
