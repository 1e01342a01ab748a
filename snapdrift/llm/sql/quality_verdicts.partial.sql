WITH worded AS (
  SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
    list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS filled
  FROM documents
), repeated AS (
  SELECT doc_id, first
  FROM (SELECT doc_id, unnest(range(1, len(words) - 3)) AS first,
          unnest(list_transform(range(1, len(words) - 3), lambda i: array_to_string(words[i:i + 4], ' '))) AS phrase
        FROM worded)
  QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
  SELECT doc_id, count(DISTINCT place) AS n_covered
  FROM (SELECT doc_id, unnest(range(first, first + 5)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
  len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(filled) - len(list_distinct(filled)) AS n_dup_lines,
  coalesce(n_covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM worded LEFT JOIN covered USING (doc_id)
