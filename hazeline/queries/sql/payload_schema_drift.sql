-- uses: landed_documents
SELECT source,
       replace(regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS field_path,
       CASE
           WHEN node.type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(node.type)
           WHEN node.type = 'VARCHAR' THEN 'string'
           ELSE 'number'
       END AS json_type,
       count(DISTINCT payload_id) AS payload_count,
       min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at
FROM (FROM landed_documents WHERE status_code = 200 AND json_type(doc) = 'OBJECT'),
     json_tree(doc) AS node
WHERE node.fullkey <> '$'
GROUP BY 1, 2, 3
