WITH pages AS ({{ fetched_pages }}), tables AS ({{ page_tables }}), {{ statement_chain }},
changes AS (
    FROM facts JOIN pages USING (page_key)
    WHERE is_reported
    QUALIFY value IS DISTINCT FROM lag(value) OVER (
        PARTITION BY url, year, metric ORDER BY fetched_at, response_id)
)
SELECT url, year, metric, row_number() OVER in_time::INT AS version, value,
    fetched_at AS valid_from, lead(fetched_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY url, year, metric ORDER BY fetched_at, response_id)
