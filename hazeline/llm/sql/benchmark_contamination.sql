WITH texts AS (
  SELECT false AS is_item, doc_id AS id, text FROM documents
  UNION ALL SELECT true, item_id, text FROM benchmark),
split AS (
  SELECT is_item, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts),
wanted AS (
  SELECT DISTINCT id AS item_id, least(len(words), 13) AS width,
    unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))])
      AS wording
  FROM split WHERE is_item AND len(words) > 0),
offered AS (
  SELECT id AS doc_id, unnest(range(1, len(words) - width + 2)) AS place,
    unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)])
      AS wording
  FROM split, (SELECT DISTINCT width FROM wanted) WHERE NOT is_item),
hit AS (
  SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
  FROM offered JOIN wanted USING (wording)),
totals AS (
  SELECT doc_id, count(DISTINCT word) AS words_hit, count(DISTINCT item) AS items_hit,
    string_agg(DISTINCT item, ',' ORDER BY item) AS items
  FROM hit GROUP BY doc_id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit,
  coalesce(items_hit, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
  n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN totals ON id = totals.doc_id
WHERE NOT is_item
