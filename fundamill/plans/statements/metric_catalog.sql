WITH tables AS ({{ delivered_tables }}), {{ statement_chain }}
SELECT section, metric, count(*) AS n_rows, count(DISTINCT page_key.stock_id) AS n_securities,
    count(DISTINCT texts[1]) AS n_labels, first(texts[1] ORDER BY uses DESC, texts[1]) AS top_label,
    metric IN ({{ metric_names }}) AS has_column
FROM (SELECT *, count(*) OVER (PARTITION BY section, texts[1]) AS uses FROM metric_rows)
GROUP BY section, metric
