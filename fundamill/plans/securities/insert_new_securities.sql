WITH absent AS (
    FROM ({{ read_listings }}) records ANTI JOIN stock_base USING (index_id, symbol)
    QUALIFY row_number() OVER (
        PARTITION BY index_id, symbol ORDER BY fetched_at, file_id, line_no) = 1
), used AS (
    SELECT stock_id FROM stock_base
    UNION SELECT stock_id FROM page_archive
    UNION SELECT stock_id FROM yearly_financials
)
SELECT stock_id, index_id, symbol, name, date_of_listing, isin_number, false AS is_new
FROM stock_base
UNION ALL
SELECT (SELECT coalesce(max(stock_id), 0)
    FROM used) + row_number() OVER (ORDER BY index_id, symbol),
    index_id, symbol, name, date_of_listing, isin_number, true
FROM absent
