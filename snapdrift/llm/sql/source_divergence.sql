WITH texts AS (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang,
        coalesce(source, '') AS source, coalesce(text, '') AS text
    FROM documents
), uses AS (
    SELECT row_no, lang, source, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), vocabulary AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (count(*) + 5)
        // sum(count(*) + 5) OVER (PARTITION BY lang) AS lang_mass
    FROM uses GROUP BY lang, term HAVING count(DISTINCT row_no) >= 30
), source_groups AS (
    SELECT DISTINCT lang, source FROM texts
), masses AS (
    SELECT lang, source, term, lang_mass, 1 + 1000000000::HUGEINT * (count(row_no) + 5)
        // sum(count(row_no) + 5) OVER (PARTITION BY lang, source) AS mass
    FROM source_groups JOIN vocabulary USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY lang, source, term, lang_mass
), items AS (
    SELECT g.lang, g.source, 'pair' AS part, h.source AS item,
        coalesce(sum(abs(ours.mass - theirs.mass)), 0) AS value
    FROM source_groups g
    JOIN source_groups h ON g.lang = h.lang AND g.source <> h.source
    LEFT JOIN masses ours ON ours.lang = g.lang AND ours.source = g.source
    LEFT JOIN masses theirs
        ON theirs.lang = h.lang AND theirs.source = h.source AND theirs.term = ours.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, mass - lang_mass
    FROM masses SEMI JOIN uses USING (lang, source, term) WHERE mass > lang_mass
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
