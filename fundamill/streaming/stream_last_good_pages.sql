SELECT url, response_id, fetched_at, sha256(html) AS body_sha256
FROM ({{ fetched_pages }})
WHERE html <> ''
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
