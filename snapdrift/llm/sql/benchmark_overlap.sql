WITH worded AS (
  SELECT is_item, id, regexp_extract_all(
      translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), item_windows AS (
  SELECT DISTINCT id AS item_id, least(len(words), 13) AS width, array_to_string(words[first:first + 12], ' ') AS phrase
  FROM (SELECT id, words, unnest(range(1, greatest(len(words) - 12, 1) + 1)) AS first
        FROM worded WHERE is_item AND len(words) > 0)
), document_windows AS (
  SELECT id, width, unnest(range(1, len(words) - width + 2)) AS first,
    unnest(list_transform(range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
  FROM worded, (SELECT DISTINCT width FROM item_windows) WHERE NOT is_item
), hits AS (
  SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
  FROM (SELECT id, item_id, unnest(range(first, first + width)) AS place
        FROM document_windows JOIN item_windows USING (width, phrase))
  GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
  sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
  coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item
