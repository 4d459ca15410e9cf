-- Every distinct listing line split into unquoted fields; null if a quoted field is left open.
SELECT file_id, index_id, fetched_at, line_no, bare,
    index_id IN (
        SELECT index_id FROM index_base WHERE lower(linktype) = 'csv' AND link ILIKE '%csv%'
    ) AS is_csv,
    CASE WHEN regexp_full_match(',' || bare, '(,("([^"]|"")*"|[^",][^,]*|))*') THEN [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || bare, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] END AS fields,
    CASE WHEN line_no = 1 THEN [
        regexp_replace(
            replace(lower(trim(field, {{ white_space }})), ' ', '_'), '^name_of_company$', 'name')
        FOR field IN fields
    ] END AS names
FROM (SELECT DISTINCT *, regexp_replace(line, '^\x{FEFF}|\r$', '', 'g') AS bare FROM listing_lines)
