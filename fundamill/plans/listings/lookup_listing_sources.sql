SELECT request, index_id, link, country,
    coalesce(lower(linktype) = 'csv' AND link ILIKE '%csv%', false) AS is_csv
FROM (SELECT DISTINCT name AS request FROM index_base WHERE name IS NOT NULL)
LEFT JOIN index_base ON name = upper(request)
QUALIFY row_number() OVER (PARTITION BY request ORDER BY index_id) = 1
