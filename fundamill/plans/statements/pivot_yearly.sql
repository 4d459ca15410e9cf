WITH incoming AS ({{ align_yearly_facts }})
SELECT *
FROM (
    PIVOT incoming ON metric IN ({{ metric_names }}) USING max(value) GROUP BY stock_id, year)
JOIN (
    SELECT stock_id, year,
        count(*) FILTER (metric NOT IN ({{ metric_names }}))::INT AS n_other_metrics
    FROM incoming GROUP BY ALL) USING (stock_id, year)
