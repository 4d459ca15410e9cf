SELECT *, if(due_on IS NULL, NULL,
    sum(n_securities) OVER (PARTITION BY index_id ORDER BY due_on NULLS LAST))::BIGINT AS backlog
FROM (
    SELECT index_id,
        CASE WHEN page.stock_id IS NULL OR modifiedon <= DATE '2024-06-01' THEN DATE '2024-06-16'
            ELSE modifiedon + 15 END AS due_on,
        count(*) AS n_securities, count(*) - count(page.stock_id) AS n_without_page
    FROM stock_base LEFT JOIN page_archive page USING (stock_id)
    GROUP BY ALL)
