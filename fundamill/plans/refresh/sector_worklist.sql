SELECT index_id, sector, n_due,
    row_number() OVER (PARTITION BY index_id ORDER BY n_due DESC, sector NULLS LAST)::INT
        AS backlog_rank,
    string_agg(stock_id, ',' ORDER BY stock_id) AS stock_ids,
    string_agg(url, ' ' ORDER BY stock_id) AS urls
FROM ({{ due_securities }})
GROUP BY index_id, sector, n_due
