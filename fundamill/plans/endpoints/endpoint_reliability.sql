WITH ordered AS (
    SELECT *, ok <> lag(ok) OVER in_time AS flipped,
        row_number() OVER in_time - row_number() OVER (
            PARTITION BY endpoint, protocol, ok ORDER BY probed_at, probe_id) AS run
    FROM (SELECT DISTINCT * FROM endpoint_probes)
    WINDOW in_time AS (PARTITION BY endpoint, protocol ORDER BY probed_at, probe_id)
)
SELECT endpoint, protocol, count(*) AS n_probes, avg(ok::INT) AS success_rate,
    median(time_taken) FILTER (ok) AS median_seconds, count(*) FILTER (flipped) AS n_flips,
    max(if(ok, 0, run_length)) AS longest_failure_run
FROM (SELECT *, count(*) OVER (PARTITION BY endpoint, protocol, ok, run) AS run_length FROM ordered)
GROUP BY endpoint, protocol
