SELECT loaded.*, stored.stock_id IS NULL AS is_new,
    stored.sector IS NULL AND loaded.sector IS NOT NULL AS is_enriched
FROM ({{ load_securities }}) loaded
LEFT JOIN stock_base stored USING (index_id, symbol)
WHERE is_new OR is_enriched
