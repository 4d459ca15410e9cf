WITH tables AS ({{ delivered_pages }}), {{ statement_chain }},
sizes AS (
    SELECT page_key.stock_id, page_key.variant, year, metric, value
    FROM facts
    WHERE is_reported AND metric IN ('sales', 'net_profit', 'total_assets')
)
SELECT stock_id, year, metric, whole.value AS consolidated, parent.value AS standalone,
    if(consolidated > 0, (consolidated - standalone) / consolidated, NULL) AS outside_share
FROM sizes whole JOIN sizes parent USING (stock_id, year, metric)
WHERE whole.variant = 'consolidated' AND parent.variant = 'standalone'
