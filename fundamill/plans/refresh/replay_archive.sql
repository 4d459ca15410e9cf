WITH pages AS (
    SELECT stock_id AS page_key, html FROM page_archive WHERE modifiedon >= DATE '2024-05-18'
), tables AS ({{ page_tables }}), {{ statement_chain }}
SELECT stock_id, year, metric, coalesce(incoming.value, stored.value) AS value,
    incoming.value IS NOT NULL AS replayed
FROM ({{ unpivot_financials }}) stored
FULL JOIN (SELECT page_key AS stock_id, * FROM facts) incoming USING (stock_id, year, metric)
