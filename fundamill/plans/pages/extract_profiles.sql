-- Patterns stand in for the CSS paths, which holds for the site's usual markup.
WITH parts AS (
    SELECT url,
        regexp_extract_all(
            regexp_extract(body, '(?s)hide-from-tablet-landscape margin-top-20">(.*?)</div>', 1),
            '<a[^>]*>') AS anchors,
        [
            replace(replace(replace(regexp_replace(part, '<[^>]*>', '', 'g'),
                '&nbsp;', chr(160)), '&quot;', '"'), '&amp;', '&')
            FOR part IN [
                regexp_extract_all(body, '(?s)flex-gap-8"><div><h1>(.*?)</h1>', 1)[1],
                regexp_extract_all(body, 'show-from-tablet-landscape">\s*<a href="([^"]*)"', 1)[1],
                regexp_extract_all(
                    regexp_extract(body, '(?s)company-profile">(.*?)<section', 1),
                    '(?s)<p>(.*?)</p>', 1)[1],
                regexp_extract_all(anchors[2], 'href="([^"]*)"', 1)[1],
                regexp_extract_all(anchors[3], 'href="([^"]*)"', 1)[1],
                regexp_extract_all(body, '(?s)id="peers"><p class="sub">(.*?)</p>', 1)[1]
            ]
        ] AS texts,
        regexp_split_to_array(
            trim(replace(texts[6], chr(10), ''), {{ white_space }}), '[\s\pZ]{2,}') AS pieces,
        list_count(texts[1:4]) = 4 AND pieces[4] IS NOT NULL AS complete
    FROM ({{ newest_responses }})
    WHERE starts_with(url, 'https://example.com/company/')
)
SELECT url,
    if(complete, trim(texts[1], {{ white_space }}), NULL) AS name,
    if(complete, texts[2], NULL) AS link,
    if(complete, texts[3], NULL) AS about,
    if(complete, texts[4], NULL) AS bse_link,
    if(complete, coalesce(texts[5], ''), NULL) AS nse_link,
    if(complete, pieces[2], NULL) AS sector,
    if(complete, pieces[4], NULL) AS industry,
    if(complete, NULL, 'missing_field') AS error
FROM parts
