-- The distinct links between symbols. Nesting is not followed.
SELECT DISTINCT src, dst
FROM (
    SELECT symbol AS src, replace(unnest(regexp_extract_all(
        regexp_extract(html, '(?s)id="peers".*?(</section>|$)'),
        'href="/company/([^"/]*)/(?:consolidated/)?"', 1)), '&amp;', '&') AS dst
    FROM (
        FROM ({{ fetched_pages }})
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1)
    JOIN stock_base ON url = 'https://example.com/company/' || symbol || '/consolidated/')
WHERE src <> dst AND dst IN (SELECT symbol FROM stock_base)
