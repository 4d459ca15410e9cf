WITH pages AS (SELECT stock_id AS page_key, html FROM page_archive),
tables AS ({{ page_tables }}), {{ statement_chain }}
SELECT page_key AS stock_id, verdict, count(value) AS n_facts,
    count(value) - count(stored) AS n_missing,
    count(*) FILTER (abs(value - stored) > 0.001) AS n_different
FROM verdicts
LEFT JOIN facts USING (page_key)
LEFT JOIN (SELECT stock_id AS page_key, year, metric, value AS stored
    FROM ({{ unpivot_financials }}))
    USING (page_key, year, metric)
GROUP BY ALL
