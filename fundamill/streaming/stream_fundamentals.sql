WITH pages AS ({{ fetched_pages }}), tables AS ({{ page_tables }}), {{ statement_chain }},
owners AS (
    SELECT stock_id, unnest(['consolidated', 'standalone']) AS variant,
        'https://example.com/company/' || symbol || unnest(['/consolidated/', '/']) AS url
    FROM stock_base
)
SELECT stock_id, variant, year, metric, value, response_id
FROM facts JOIN pages USING (page_key) JOIN owners USING (url)
QUALIFY row_number() OVER (
    PARTITION BY stock_id, variant, year, metric ORDER BY fetched_at DESC, response_id DESC) = 1
