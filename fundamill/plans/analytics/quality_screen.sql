SELECT stock_id, symbol, good_returns, always_profitable,
    coalesce(earliest.sales > 0 AND latest.sales >= 1.5 * earliest.sales, false) AS growing,
    coalesce(latest.equity_capital + latest.reserves > 0
        AND latest.equity_capital + latest.reserves >= latest.borrowings, false) AS modest_debt,
    good_returns AND always_profitable AND growing AND modest_debt AS passes
FROM (
    SELECT stock_id, bool_and(coalesce(roce, roe, 0) >= 15) AS good_returns,
        bool_and(coalesce(net_profit, 0) > 0) AS always_profitable
    FROM yearly_financials
    WHERE year BETWEEN 2019 AND 2023
    GROUP BY stock_id
    HAVING count(*) = 5)
JOIN stock_base USING (stock_id)
JOIN (FROM yearly_financials WHERE year = 2019) earliest USING (stock_id)
JOIN (FROM yearly_financials WHERE year = 2023) latest USING (stock_id)
