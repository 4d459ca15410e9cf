WITH layers AS (
    SELECT *, 0 AS n_other_metrics, 0 AS layer FROM yearly_financials
    UNION ALL BY NAME
    SELECT *, 1 AS layer FROM ({{ refreshed_years }})
)
SELECT stock_id, year, arg_max(COLUMNS(* EXCLUDE (stock_id, year, n_other_metrics, layer)), layer),
    max(layer) = 1 AS refreshed, max(n_other_metrics) AS n_other_metrics
FROM layers
GROUP BY stock_id, year
