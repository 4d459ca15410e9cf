SELECT coalesce(groups.issuer_id, stock_id) AS issuer_id, year, metric, value, stock_id,
    count(*) OVER fact AS n_candidates,
    count(DISTINCT nullif(value, 0)) OVER fact > 1 AS is_disputed
FROM ({{ unpivot_financials }})
LEFT JOIN ({{ issuer_groups }}) groups USING (stock_id)
LEFT JOIN page_archive USING (stock_id)
WINDOW fact AS (PARTITION BY coalesce(groups.issuer_id, stock_id), year, metric)
QUALIFY row_number() OVER (fact ORDER BY value = 0, modifiedon DESC NULLS LAST, stock_id) = 1
