WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(
      translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id,
    unnest(list_transform(range(1, greatest(len(words) - 2, 1) + 1), lambda i: array_to_string(words[i:i + 2], ' '))) AS shingle
  FROM worded WHERE len(words) > 0
), set_sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), intersections AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_common FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), linked AS (
  SELECT one, other FROM intersections JOIN set_sizes a ON a.doc_id = one JOIN set_sizes b ON b.doc_id = other
  WHERE 100 * n_common >= 90 * (a.n_shingles + b.n_shingles - n_common)
), reached(doc_id, member) AS (
  SELECT doc_id, doc_id FROM documents
  UNION SELECT doc_id, other FROM reached JOIN linked ON member = one
)
SELECT doc_id, n_shingles, min(member) AS component_id FROM set_sizes JOIN reached USING (doc_id) GROUP BY ALL
