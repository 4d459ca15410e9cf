SELECT endpoint, protocol, arg_min(ok, age) AS is_working, max(probed_at) AS last_probed_at,
    max(probed_at) FILTER (ok) AS last_ok_at,
    coalesce(min(age) FILTER (ok) - 1, count(*)) AS failures_since_ok
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY endpoint, protocol ORDER BY probed_at DESC, probe_id DESC) AS age
    FROM (SELECT DISTINCT * FROM endpoint_probes))
GROUP BY endpoint, protocol
