SELECT url, response_id, status, fetched_at, length(body) AS body_chars,
    status IS NOT DISTINCT FROM 200 AS is_ok, n_responses
FROM ({{ newest_responses }})
JOIN (SELECT url, count(DISTINCT response_id) AS n_responses FROM responses GROUP BY url)
    USING (url)
