WITH answers AS (
    SELECT url, if(json_valid(body), body, NULL) AS answer,
        if(json_type(answer, '$[0].url') = 'VARCHAR', answer ->> '$[0].url', NULL) AS hit,
        json_type(answer) = 'ARRAY' AND json_array_length(answer) = 0 AS is_empty
    FROM ({{ newest_responses }})
)
SELECT stock_id,
    CASE WHEN by_symbol.hit IS NOT NULL THEN 'symbol'
        WHEN by_symbol.is_empty AND by_name.hit IS NOT NULL THEN 'name'
        ELSE 'unresolved' END AS matched_by,
    'https://example.com' || if(by_symbol.is_empty, by_name.hit, by_symbol.hit) AS company_url
FROM ({{ company_search_requests }})
LEFT JOIN answers by_symbol ON by_symbol.url = symbol_url
LEFT JOIN answers by_name ON by_name.url = name_url
