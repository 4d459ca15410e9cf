WITH cut AS (
    SELECT stock_id, [regexp_replace(text, '(?is)-re.*', '') FOR text IN [symbol, name]] AS terms,
        [
            'https://example.com/api/company/search/?q='
                || replace(replace(replace(url_encode(term), '%20', '+'), '%2A', '*'), '~', '%7E')
            FOR term IN terms
        ] AS urls
    FROM stock_base
    WHERE sector IS NULL
)
SELECT stock_id, terms[1] AS symbol_term, terms[2] AS name_term, urls[1] AS symbol_url,
    urls[2] AS name_url
FROM cut
