WITH inserted AS (
    SELECT listed.* EXCLUDE (is_new), sector, industry, about
    FROM ({{ insert_new_securities }}) listed LEFT JOIN stock_base USING (stock_id)
), enriched AS (
    WITH stock_base AS (FROM inserted) FROM ({{ enrich_securities }})
)
SELECT stock_id, index_id, symbol, name, date_of_listing, isin_number, enriched.sector,
    enriched.industry, enriched.about
FROM inserted JOIN enriched USING (stock_id)
