SELECT year, metric, count(*) - count(value) AS n_null, count(*) FILTER (value = 0) AS n_zero,
    count(*) FILTER (value <> 0) AS n_filled, min(nullif(value, 0)) AS min_value,
    max(nullif(value, 0)) AS max_value, avg(nullif(value, 0)) AS mean_value
FROM yearly_financials UNPIVOT INCLUDE NULLS (value FOR metric IN ({{ metric_names }}))
GROUP BY year, metric
