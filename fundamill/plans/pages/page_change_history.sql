SELECT url, count(*) AS n_fetches, count(DISTINCT html) AS n_versions,
    count(*) FILTER (changed) AS n_changes, max(fetched_at) FILTER (changed) AS last_changed_at
FROM (
    SELECT *, html <> lag(html) OVER (PARTITION BY url ORDER BY fetched_at, response_id) AS changed
    FROM ({{ fetched_pages }})
    WHERE html IS NOT NULL)
GROUP BY url
