-- Each document cut at two drawn token borders, with digests of its rearranged and original text.
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS tokens,
        len(tokens) AS n, sha256('42:' || doc_id) AS hex,
        ('0x' || hex[1:8])::BIGINT % (n + 1) AS one, ('0x' || hex[9:16])::BIGINT % (n + 1) AS other,
        CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>')
                OR ('0x' || hex[17:24])::BIGINT % 100 >= 50 THEN 'plain'
            WHEN ('0x' || hex[25:32])::BIGINT % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM documents
), parts AS (
    SELECT *, coalesce(array_to_string(tokens[1:least(one, other)], ''), '') AS head,
        coalesce(array_to_string(tokens[least(one, other) + 1:greatest(one, other)], ''), '')
            AS middle,
        coalesce(array_to_string(tokens[greatest(one, other) + 1:], ''), '') AS tail
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(head)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle ELSE whole END)
        AS output_sha256,
    sha256(whole) AS restored_sha256
FROM parts
