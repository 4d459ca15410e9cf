WITH counts AS (
    SELECT stock_id, count(*) AS n FROM ({{ refresh_fundamentals }}) GROUP BY ALL
), {{ refresh_decisions }}
SELECT stock_id, if(outcome = 'accepted', DATE '2024-06-16', modifiedon) AS modifiedon,
    sha256(coalesce(accepted.html, page_archive.html)) AS html_sha256, coalesce(n, 0) AS n_facts
FROM page_archive
FULL JOIN (FROM decisions JOIN pages USING (page_key) WHERE outcome = 'accepted') accepted
    USING (stock_id)
LEFT JOIN counts USING (stock_id)
