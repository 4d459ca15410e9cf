WITH good AS (FROM responses WHERE status = 200),
shown AS (
    WITH responses AS (FROM good)
    SELECT sector, industry,
        regexp_extract(url, '^https://example\.com/company/(.*?)(/consolidated)?/$', 1) AS symbol
    FROM ({{ extract_profiles }}) JOIN ({{ newest_responses }}) USING (url)
    WHERE error IS NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT stock_id, stored.sector AS stored_sector, stored.industry AS stored_industry, shown.sector,
    shown.industry
FROM stock_base stored JOIN shown USING (symbol)
WHERE stored.sector IS NOT NULL
    AND (trim(stored.sector, {{ white_space }}) <> shown.sector
        OR trim(stored.industry, {{ white_space }}) IS DISTINCT FROM shown.industry)
