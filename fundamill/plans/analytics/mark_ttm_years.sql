WITH pages AS (
    SELECT stock_id AS page_key, html FROM page_archive
), tables AS ({{ page_tables }}), {{ statement_chain }},
filled AS (
    SELECT stock_id, year, bool_and(metric IN (
        'sales', 'expenses', 'operating_profit', 'opm', 'other_income', 'interest', 'depreciation',
        'profit_before_tax', 'net_profit', 'eps', 'dividend_payout')) AS only_earnings
    FROM ({{ unpivot_financials }}) WHERE value <> 0 GROUP BY ALL
), signs AS (
    SELECT stock_id, year, kind AS page_kind,
        year = max(year) OVER (PARTITION BY stock_id) AND coalesce(only_earnings, false)
            AS zero_filled
    FROM yearly_financials
    LEFT JOIN filled USING (stock_id, year)
    LEFT JOIN (
        SELECT page_key AS stock_id, year, kind FROM periods
        WHERE section = 'profit-loss' AND is_used) USING (stock_id, year)
)
SELECT *, zero_filled OR coalesce(page_kind = 'ttm', false) AS is_ttm,
    zero_filled AND coalesce(page_kind = 'year', false) AS is_outdated
FROM signs
