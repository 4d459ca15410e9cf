WITH hosts AS (
    SELECT *, count(*) OVER (PARTITION BY source_id) AS n_hosts
    FROM (SELECT DISTINCT source_id, split_part(endpoint, ':', 1) AS host
        FROM ({{ extract_endpoints }}))
)
SELECT a.source_id AS source_id_a, b.source_id AS source_id_b, a.n_hosts AS n_hosts_a,
    b.n_hosts AS n_hosts_b, count(*) AS n_shared,
    n_shared / (a.n_hosts + b.n_hosts - n_shared) AS jaccard
FROM hosts a JOIN hosts b ON a.host = b.host AND a.source_id < b.source_id
GROUP BY a.source_id, b.source_id, a.n_hosts, b.n_hosts
