SELECT stock_id, year, metric, coalesce(incoming.value, stored.value) AS value,
    CASE WHEN stored.value IS NULL THEN 'inserted' WHEN incoming.value IS NULL THEN 'kept'
        WHEN incoming.value = stored.value THEN 'unchanged' ELSE 'updated' END AS change
FROM ({{ unpivot_financials }}) stored
FULL JOIN ({{ align_yearly_facts }}) incoming USING (stock_id, year, metric)
