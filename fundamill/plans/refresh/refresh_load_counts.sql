WITH {{ refresh_decisions }}
SELECT index_id, sector, count(*) AS n_securities, count(outcome) AS n_due,
    count(*) FILTER (outcome = 'accepted') AS n_accepted,
    count(*) FILTER (outcome = 'accepted' AND variant = 'standalone') AS n_standalone,
    count(*) FILTER (outcome <> 'accepted') AS n_rejected,
    coalesce(sum(length(html)) FILTER (outcome = 'accepted'), 0)::BIGINT AS page_chars,
    coalesce(sum(fact_count), 0)::BIGINT AS n_facts, coalesce(sum(year_count), 0)::BIGINT AS n_years
FROM stock_base
LEFT JOIN decisions USING (stock_id)
LEFT JOIN pages USING (page_key)
LEFT JOIN (
    SELECT page_key, count(*) AS fact_count, count(DISTINCT year) AS year_count
    FROM facts GROUP BY ALL) USING (page_key)
GROUP BY index_id, sector
