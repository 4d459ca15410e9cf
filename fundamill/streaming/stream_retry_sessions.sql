WITH marked AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY url ORDER BY fetched_at, response_id)
        + INTERVAL 5 MINUTES AS after_gap
    FROM (SELECT DISTINCT * FROM responses)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY url ORDER BY fetched_at, response_id)
        AS session
    FROM marked
)
SELECT url, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_attempts,
    count(*) FILTER (status IS DISTINCT FROM 200) AS n_failures,
    last(status IS NOT DISTINCT FROM 200 ORDER BY fetched_at, response_id) AS succeeded
FROM numbered
GROUP BY url, session
