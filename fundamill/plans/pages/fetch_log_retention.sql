SELECT fetched_at::DATE AS fetch_day, count(*) AS n_responses,
    count(*) FILTER (is_newest) AS n_newest,
    count(*) FILTER (is_newest AND status = 200) AS n_newest_ok
FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
        AS is_newest
    FROM (SELECT DISTINCT response_id, url, status, fetched_at FROM responses))
GROUP BY fetch_day
