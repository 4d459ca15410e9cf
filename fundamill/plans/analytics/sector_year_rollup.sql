SELECT year,
    CASE grouping(sector, industry) WHEN 0 THEN 'industry' WHEN 1 THEN 'sector' ELSE 'market' END
        AS level,
    sector, industry, count(*) AS n_securities, sum(sales) AS total_sales,
    sum(net_profit) AS total_net_profit,
    sum(operating_profit) / sum(sales) FILTER (operating_profit IS NOT NULL) AS operating_margin,
    count(*) FILTER (net_profit < 0) AS n_loss_making
FROM yearly_financials JOIN stock_base USING (stock_id)
WHERE sales > 0
GROUP BY year, ROLLUP (sector, industry)
