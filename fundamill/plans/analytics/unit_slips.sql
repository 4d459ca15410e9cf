WITH positive AS (FROM yearly_financials WHERE sales > 0),
compared AS (
    SELECT now.stock_id, now.year, now.sales,
        if(now.expenses > 0 AND now.expenses + now.operating_profit > 0,
            now.expenses + now.operating_profit,
            if(earlier.sales / later.sales BETWEEN 0.5 AND 2, sqrt(earlier.sales * later.sales),
                NULL)
        ) AS expected_sales,
        pow(10, round(log10(now.sales / expected_sales))) AS factor,
        now.sales / factor AS corrected_sales
    FROM positive now
    LEFT JOIN positive earlier ON earlier.stock_id = now.stock_id AND earlier.year = now.year - 1
    LEFT JOIN positive later ON later.stock_id = now.stock_id AND later.year = now.year + 1
)
FROM compared WHERE factor <> 1 AND corrected_sales / expected_sales BETWEEN 0.5 AND 2
