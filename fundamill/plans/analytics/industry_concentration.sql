SELECT industry, year, count(*) AS n_securities, sum(share * share) AS hhi,
    list_sum(max(share, 3)) AS top3_share,
    first(stock_id ORDER BY sales DESC, stock_id) AS leader_stock_id
FROM (
    SELECT *, sales / sum(sales) OVER (PARTITION BY industry, year) AS share
    FROM yearly_financials JOIN stock_base USING (stock_id)
    WHERE sales > 0 AND industry <> '')
GROUP BY industry, year
