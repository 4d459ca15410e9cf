SELECT stock_id, year, metric, coalesce(incoming.value, stored.value) AS value,
    if(is_reported, 'incoming', 'stored') AS origin
FROM ({{ unpivot_financials }}) stored
FULL JOIN (FROM ({{ align_yearly_facts }}) WHERE is_reported) incoming
    USING (stock_id, year, metric)
