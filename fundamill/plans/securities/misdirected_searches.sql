WITH hits AS (
    SELECT stock_id, symbol, name, matched_by,
        nullif(regexp_extract(
            company_url, '^https://example\.com/company/(.*?)(/consolidated)?/$', 1), ''
        ) AS hit_symbol,
        if(json_valid(body), body, NULL) AS answer,
        if(json_type(answer, '$[0].name') = 'VARCHAR', answer ->> '$[0].name', NULL) AS given_name
    FROM ({{ resolve_company_urls }})
    JOIN ({{ company_search_requests }}) USING (stock_id)
    JOIN ({{ newest_responses }}) ON url = if(matched_by = 'symbol', symbol_url, name_url)
    JOIN stock_base USING (stock_id)
    WHERE company_url IS NOT NULL
), cut AS (
    SELECT name AS full_name, regexp_replace(name, '(?is)-re.*', '') AS name, '' AS isin_number
    FROM (SELECT name FROM stock_base UNION SELECT given_name FROM hits)
), forms AS (
    SELECT full_name AS name, form FROM (WITH stock_base AS (FROM cut) FROM ({{ security_marks }}))
), holders AS (
    SELECT symbol AS hit_symbol, list(form) AS stored_forms, min(name) AS stored_name
    FROM stock_base JOIN forms USING (name) GROUP BY symbol
), judged AS (
    SELECT hits.*, stored_name, own.form, list_append(stored_forms, given.form) AS theirs
    FROM hits
    LEFT JOIN holders USING (hit_symbol)
    LEFT JOIN forms own ON own.name = hits.name
    LEFT JOIN forms given ON given.name = given_name
)
SELECT stock_id, symbol, name, matched_by, hit_symbol,
    coalesce(given_name, stored_name) AS hit_name,
    if(form IS NULL OR list_count(theirs) = 0, 'undecided', 'other_company') AS verdict
FROM judged
WHERE coalesce(hit_symbol NOT IN (symbol, regexp_replace(symbol, '(?is)-re.*', '')), true)
    AND NOT coalesce(list_contains(theirs, form), false)
