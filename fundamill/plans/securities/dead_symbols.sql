SELECT stock_id, index_id, symbol, last_ok_on, min(day) AS missing_since,
    count(DISTINCT day) AS n_days, count(DISTINCT response_id) AS n_requests
FROM stock_base
JOIN (
    SELECT *, fetched_at::DATE AS day,
        max(day) FILTER (status = 200) OVER (PARTITION BY url) AS last_ok_on
    FROM responses
) ON url = 'https://example.com/company/' || symbol || '/consolidated/'
WHERE status = 404 AND coalesce(day > last_ok_on, true)
GROUP BY ALL
HAVING n_days >= 2
