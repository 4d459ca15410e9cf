SELECT stock_id, year, metric, if(is_reported, 'restated', 'wiped') AS kind,
    stored.value AS old_value, incoming.value AS new_value,
    (new_value - old_value) / abs(old_value) AS relative_change
FROM ({{ align_yearly_facts }}) incoming
JOIN ({{ unpivot_financials }}) stored USING (stock_id, year, metric)
WHERE old_value <> 0
    AND (NOT is_reported OR 100 * abs(new_value - old_value) > abs(old_value) + 0.001)
