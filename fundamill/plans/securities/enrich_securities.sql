SELECT stock_id,
    coalesce(page.sector, stored.sector) AS sector,
    coalesce(page.industry, stored.industry) AS industry,
    coalesce(page.about, stored.about) AS about,
    CASE WHEN stored.sector IS NOT NULL THEN 'kept' WHEN company_url IS NULL THEN 'unresolved'
        WHEN page.url IS NULL THEN 'no_response' ELSE coalesce(page.error, 'enriched') END
            AS outcome
FROM stock_base stored
LEFT JOIN ({{ resolve_company_urls }}) USING (stock_id)
LEFT JOIN ({{ extract_profiles }}) page ON page.url = company_url
