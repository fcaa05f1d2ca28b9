-- Each field of a data line read as every type; a list entry is null where that fails.
SELECT line_no,
       [f = '\N' FOR f IN fields] AS is_null,
       [if(regexp_full_match(f, '-?\d+'), try_cast(f AS BIGINT), NULL) FOR f IN fields] AS whole,
       [if(regexp_full_match(f, '-?\d+(\.\d+)?'), try_cast(f AS DECIMAL(18, 6)), NULL)
        FOR f IN fields] AS number,
       [if(regexp_full_match(f, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'),
           try_cast(f AS TIMESTAMP), NULL)
        FOR f IN fields] AS moment,
       [if(f = '\N', NULL, array_to_string(
            [replace(replace(replace(part, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))
             FOR part IN string_split(f, '\\')], '\'))
        FOR f IN fields] AS words
FROM (SELECT line_no, string_split(line_text, chr(9)) AS fields FROM dump_lines)
WHERE regexp_full_match(fields[1], '-?\d+')
