WITH pages AS ({{ fetched_pages }}), tables AS ({{ page_tables }}), {{ statement_chain }}
SELECT *, n_pages / sum(n_pages) OVER (PARTITION BY fetch_date, variant) AS share
FROM (
    SELECT fetched_at::DATE AS fetch_date,
        if(url LIKE '%/consolidated/', 'consolidated', 'standalone') AS variant, verdict,
        count(*) AS n_pages, count(DISTINCT url) AS n_urls
    FROM pages JOIN verdicts USING (page_key)
    GROUP BY ALL)
