WITH held AS (FROM yearly_financials WHERE promoters > 0)
SELECT now.stock_id, now.year, earlier.year AS previous_year,
    round(now.promoters - earlier.promoters, 2) AS promoter_change,
    round(now.institutions - earlier.institutions, 2) AS institution_change
FROM held now
ASOF JOIN held earlier ON now.stock_id = earlier.stock_id AND now.year > earlier.year
WHERE abs(promoter_change) >= 5
