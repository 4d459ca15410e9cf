WITH offers AS (
    SELECT source_id, list_id, offer.endpoint, first(ok ORDER BY probed_at, probe_id) AS worked
    FROM ({{ extract_endpoints }}) offer
    JOIN (SELECT DISTINCT list_id, fetched_at FROM endpoint_lists) USING (list_id)
    LEFT JOIN endpoint_probes probe ON probe.endpoint = offer.endpoint
        AND probed_at BETWEEN fetched_at AND fetched_at + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT source_id, count(endpoint) AS n_offers, count(worked) AS n_probed,
    count(*) FILTER (worked) AS n_working, n_working / nullif(n_probed, 0) AS working_share
FROM endpoint_sources LEFT JOIN offers USING (source_id)
GROUP BY source_id
