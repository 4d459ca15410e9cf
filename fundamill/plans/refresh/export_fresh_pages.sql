SELECT stock_id, row_number() OVER (ORDER BY stock_id) AS page_no, modifiedon,
    length(html) AS html_chars
FROM page_archive
WHERE modifiedon >= DATE '2024-05-18'
