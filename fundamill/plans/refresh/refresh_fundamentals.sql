WITH {{ refresh_decisions }}
SELECT stock_id, year, metric, coalesce(incoming.value, stored.value) AS value
FROM ({{ unpivot_financials }}) stored
FULL JOIN (FROM decisions JOIN facts USING (page_key)) incoming USING (stock_id, year, metric)
