SELECT date_trunc('hour', fetched_at) AS hour_start,
    CASE WHEN url LIKE '%/api/company/search/%' THEN 'search'
        WHEN url LIKE '%/consolidated/' THEN 'consolidated' ELSE 'standalone' END AS kind,
    count(*) AS n_responses, count(*) FILTER (status = 200) AS n_ok,
    count(*) FILTER (status = 429) AS n_throttled,
    count(*) FILTER (status // 100 = 5) AS n_server_errors, count(*) - count(status) AS n_no_answer,
    count(*) FILTER (status NOT IN (200, 429) AND status // 100 <> 5) AS n_other,
    n_ok / n_responses AS ok_share
FROM (SELECT DISTINCT * FROM responses)
GROUP BY hour_start, kind
