SELECT split_part(endpoint, ':', 1) AS host, endpoint, source_id,
    count(*) OVER (PARTITION BY host) AS n_mentions
FROM ({{ extract_endpoints }})
QUALIFY row_number() OVER (PARTITION BY host ORDER BY source_id, list_id, pos) = 1
