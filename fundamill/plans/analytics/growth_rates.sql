WITH positive AS (
    SELECT stock_id, year, if(sales > 0, sales, NULL) AS sales,
        if(net_profit > 0, net_profit, NULL) AS profit
    FROM yearly_financials
)
SELECT now.stock_id, now.year, now.sales / one.sales - 1 AS sales_growth,
    now.profit / one.profit - 1 AS profit_growth,
    pow(now.sales / three.sales, 1 / 3) - 1 AS sales_cagr_3y,
    pow(now.sales / five.sales, 1 / 5) - 1 AS sales_cagr_5y,
    pow(now.profit / three.profit, 1 / 3) - 1 AS profit_cagr_3y
FROM positive now
LEFT JOIN positive one ON one.stock_id = now.stock_id AND one.year = now.year - 1
LEFT JOIN positive three ON three.stock_id = now.stock_id AND three.year = now.year - 3
LEFT JOIN positive five ON five.stock_id = now.stock_id AND five.year = now.year - 5
