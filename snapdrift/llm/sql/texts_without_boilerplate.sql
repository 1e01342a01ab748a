WITH numbered AS (
  SELECT doc_id, source, line_no, line, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
  FROM (SELECT doc_id, source, unnest(parts) AS line, unnest(range(len(parts))) AS line_no
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents))
), boilerplate AS (
  SELECT trimmed, true AS is_removed FROM numbered WHERE trimmed <> ''
  GROUP BY trimmed HAVING count(DISTINCT source) + max((source IS NULL)::INT) >= 5
), cleaned AS (
  SELECT doc_id, count(*) AS n_lines, count(is_removed) AS n_removed,
    coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_removed IS NULL), '') AS text
  FROM numbered LEFT JOIN boilerplate USING (trimmed) GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed, cleaned.text
FROM documents LEFT JOIN cleaned USING (doc_id)
