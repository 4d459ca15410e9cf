SELECT split_part(endpoint, ':', 1) AS host, endpoint, probed_at, time_taken
FROM ({{ extract_endpoints }})
JOIN endpoint_sources USING (source_id)
JOIN (
    FROM endpoint_probes
    QUALIFY row_number() OVER (
        PARTITION BY endpoint, protocol ORDER BY probed_at DESC, probe_id DESC) = 1
) USING (endpoint, protocol)
WHERE protocol = 'http' AND ok
QUALIFY row_number() OVER (PARTITION BY host ORDER BY source_id, list_id, pos) = 1
