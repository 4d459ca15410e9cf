SELECT stock_id, year, industry, count(*) OVER peers AS n_peers,
    rank() OVER (peers ORDER BY sales DESC) AS sales_rank,
    percent_rank() OVER (peers ORDER BY sales) AS sales_percentile,
    median(opm) OVER peers AS median_opm, opm - median_opm AS opm_gap
FROM yearly_financials JOIN stock_base USING (stock_id)
WHERE sales > 0 AND industry <> ''
WINDOW peers AS (PARTITION BY industry, year)
