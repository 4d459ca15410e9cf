-- The metric columns of the wide yearly table.
'sales', 'expenses', 'operating_profit', 'opm', 'other_income', 'interest', 'depreciation',
'profit_before_tax', 'net_profit', 'eps', 'dividend_payout', 'equity_capital', 'reserves',
'borrowings', 'other_liabilities', 'total_liabilities', 'fixed_assets', 'other_assets',
'total_assets', 'operating_cash_flow', 'investing_cash_flow', 'financing_cash_flow',
'net_cash_flow', 'debtor_days', 'roce', 'roe', 'promoters', 'institutions', 'retail',
'no_of_shareholders'
