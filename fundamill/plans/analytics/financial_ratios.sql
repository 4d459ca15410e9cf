WITH figures AS (SELECT *, equity_capital + reserves AS equity FROM yearly_financials)
SELECT stock_id, year,
    if(sales > 0, net_profit / sales, NULL) AS net_margin,
    if(total_assets > 0, sales / total_assets, NULL) AS asset_turnover,
    if(equity > 0, borrowings / equity, NULL) AS debt_to_equity,
    if(interest > 0, (profit_before_tax + interest) / interest, NULL) AS interest_cover,
    if(equity + opening > 0, 2 * net_profit / (equity + opening), NULL) AS return_on_equity,
    operating_cash_flow + investing_cash_flow AS free_cash_flow
FROM figures
LEFT JOIN (SELECT stock_id, year + 1 AS year, equity AS opening FROM figures) USING (stock_id, year)
