WITH filled AS (
    SELECT stock_id, year, nullif(COLUMNS(* EXCLUDE (stock_id, year)), 0) FROM yearly_financials
), differences AS (
    SELECT stock_id, year,
        sales - expenses - operating_profit AS operating,
        total_assets - total_liabilities AS balance,
        fixed_assets + other_assets - total_assets AS assets,
        equity_capital + reserves + borrowings + other_liabilities - total_liabilities
            AS liabilities,
        operating_cash_flow + investing_cash_flow + financing_cash_flow - net_cash_flow AS cash,
        promoters + institutions + retail - 100 AS holdings
    FROM filled
)
SELECT stock_id, year, rule, round(exact, 2) AS difference
FROM differences
    UNPIVOT (exact FOR rule IN (operating, balance, assets, liabilities, cash, holdings))
WHERE abs(difference) > 2
