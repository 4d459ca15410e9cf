-- Each due security's deciding response, beside the facts of every newest page.
newest AS ({{ newest_responses }}),
pages AS (
    SELECT response_id AS page_key, body AS html FROM newest WHERE status = 200
),
tables AS ({{ page_tables }}), {{ statement_chain }},
results AS (
    SELECT url, response_id, coalesce(verdict, 'bad_status') AS result
    FROM newest LEFT JOIN verdicts ON page_key = response_id
), decisions AS (
    SELECT stock_id, if(main.result = 'doubtful', 'standalone', 'consolidated') AS variant,
        coalesce(if(variant = 'standalone', fallback.result, main.result), 'no_response')
            AS outcome,
        if(variant = 'standalone', fallback.response_id, main.response_id) AS page_key
    FROM ({{ due_securities }}) due
    LEFT JOIN results main ON main.url = due.url
    LEFT JOIN results fallback ON fallback.url = 'https://example.com/company/' || symbol || '/'
)
