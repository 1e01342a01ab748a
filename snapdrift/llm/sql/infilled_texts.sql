WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n,
        [('0x' || substr(sha256('1:' || doc_id), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS dice
    FROM documents
), planned AS (
    SELECT *,
        least(dice[1] % (n + 1), dice[2] % (n + 1)) AS low,
        greatest(dice[1] % (n + 1), dice[2] % (n + 1)) AS high,
        CASE WHEN n = 0 OR regexp_matches(text, '<[PSM]>') OR dice[3] % 100 >= 90 THEN 'plain'
            WHEN dice[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), parts AS (
    SELECT *, '<P>' || substr(text, 1, low) AS head, '<S>' || substr(text, high + 1) AS tail,
        '<M>' || substr(text, low + 1, high - low) AS gap
    FROM planned
)
SELECT doc_id, n, form,
    CASE WHEN form <> 'plain' THEN low END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN high - low END AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN head || tail || gap WHEN 'spm' THEN tail || head || gap
        ELSE text END) AS output_sha256,
    sha256(text) AS restored_sha256
FROM parts
