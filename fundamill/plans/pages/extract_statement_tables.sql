WITH pages AS (
    SELECT url AS page_key, body AS html
    FROM ({{ newest_responses }})
    WHERE status = 200 AND starts_with(url, 'https://example.com/company/')
)
SELECT page_key AS url, section,
    if(error IS NULL, coalesce(array_to_string(headers, '|'), ''), NULL) AS headers,
    if(error IS NULL, coalesce(array_to_string(
        [coalesce(array_to_string(cells, '|'), '') FOR cells IN cell_rows], chr(10)), ''), NULL)
        AS cell_rows,
    error
FROM ({{ page_tables }})
