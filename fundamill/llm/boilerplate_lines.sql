WITH texts AS (
    SELECT row_number() OVER () AS document, doc_id,
        string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS MATERIALIZED (
    SELECT *,
        translate(
            regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS key
    FROM (
        SELECT document, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
        FROM texts
    )
), keys AS (
    SELECT key, key <> '' AND count(DISTINCT doc_id) >= 10 AS dropped FROM lines GROUP BY key
)
SELECT doc_id,
    count(*) AS n_lines,
    count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM lines JOIN keys USING (key)
GROUP BY document, doc_id
