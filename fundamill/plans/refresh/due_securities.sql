SELECT stock_base.*, 'https://example.com/company/' || symbol || '/consolidated/' AS url,
    count(*) OVER (PARTITION BY index_id, sector) AS n_due
FROM stock_base LEFT JOIN page_archive page USING (stock_id)
WHERE page.stock_id IS NULL OR modifiedon <= DATE '2024-06-01'
