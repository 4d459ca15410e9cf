WITH reported AS (FROM yearly_financials WHERE sales <> 0)
SELECT now.stock_id, now.year + 1 AS first_year, later.year - 1 AS last_year,
    last_year - first_year + 1 AS n_years
FROM reported now
ASOF JOIN reported later ON now.stock_id = later.stock_id AND now.year < later.year
WHERE n_years > 0
