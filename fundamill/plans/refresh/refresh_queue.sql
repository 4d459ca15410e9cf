SELECT stock_id, index_id, sector,
    row_number() OVER (PARTITION BY index_id ORDER BY n_due DESC, sector NULLS LAST, stock_id)
        AS queue_pos,
    url, replace(url, '/consolidated/', '/') AS standalone_url
FROM ({{ due_securities }})
