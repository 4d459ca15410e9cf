-- The facts on the accepted pages of due securities, side by side for each year.
WITH {{ refresh_decisions }},
incoming AS (SELECT stock_id, year, metric, value FROM decisions JOIN facts USING (page_key))
SELECT *
FROM (
    PIVOT incoming ON metric IN ({{ metric_names }}) USING max(value) GROUP BY stock_id, year)
JOIN (
    SELECT stock_id, year,
        count(*) FILTER (metric NOT IN ({{ metric_names }}))::INT AS n_other_metrics
    FROM incoming GROUP BY ALL) USING (stock_id, year)
