SELECT DISTINCT main.response_id AS consolidated_id, fallback.response_id AS standalone_id,
    regexp_extract(fallback.url, '^https://example\.com/company/([^/]+)/$', 1) AS symbol,
    fallback.status AS standalone_status,
    (epoch_us(fallback.fetched_at) - epoch_us(main.fetched_at)) / 1e6 AS delay_seconds
FROM responses main
JOIN responses fallback ON main.url = fallback.url || 'consolidated/'
WHERE main.status = 200 AND symbol <> '' AND delay_seconds BETWEEN 0 AND 300
