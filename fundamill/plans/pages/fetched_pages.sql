-- Every company page that was fetched successfully, once.
SELECT DISTINCT response_id AS page_key, body AS html, response_id, url, fetched_at
FROM responses
WHERE status = 200 AND starts_with(url, 'https://example.com/company/')
