WITH centred AS (
    SELECT stock_id, year, metric, sector, value, median(value) OVER peers AS median
    FROM (FROM yearly_financials UNPIVOT (value FOR metric IN (opm, roce, debtor_days)))
    JOIN stock_base USING (stock_id)
    WHERE sector <> '' AND value <> 0
    WINDOW peers AS (PARTITION BY sector, year, metric)
    QUALIFY count(*) OVER peers >= 5
)
SELECT *, median(abs(value - median)) OVER (PARTITION BY sector, year, metric) AS mad,
    (value - median) / mad AS score
FROM centred
QUALIFY mad > 0 AND abs(value - median) > 5 * mad
