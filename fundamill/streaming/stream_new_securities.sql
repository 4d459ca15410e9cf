SELECT index_id, symbol, name, date_of_listing, isin_number, fetched_at AS first_seen,
    max(fetched_at) OVER (PARTITION BY index_id, symbol) AS last_seen
FROM ({{ read_listings }}) records ANTI JOIN stock_base USING (index_id, symbol)
QUALIFY row_number() OVER (PARTITION BY index_id, symbol ORDER BY fetched_at, file_id, line_no) = 1
