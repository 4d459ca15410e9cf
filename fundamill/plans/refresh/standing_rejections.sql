WITH {{ refresh_decisions }},
judged AS (
    SELECT url FROM ({{ due_securities }})
    UNION
    SELECT url FROM decisions JOIN results ON response_id = page_key
)
SELECT url, response_id, result AS verdict
FROM results JOIN judged USING (url)
WHERE result NOT IN ('accepted', 'bad_status')
