WITH {{ listing_snapshots }},
compared AS (
    SELECT index_id, symbol, stock_id, day, concat_ws(',',
        if(a.name IS DISTINCT FROM b.name, 'name', NULL),
        if(a.date_of_listing IS DISTINCT FROM b.date_of_listing, 'date_of_listing', NULL),
        if(a.isin_number IS DISTINCT FROM b.isin_number, 'isin_number', NULL)) AS unequal
    FROM (FROM snapshots WHERE next_day IS NULL) a
    FULL JOIN (FROM stock_base SEMI JOIN days USING (index_id)) b USING (index_id, symbol)
)
SELECT index_id, symbol, stock_id,
    CASE WHEN stock_id IS NULL THEN 'not_stored' WHEN day IS NULL THEN 'delisted'
        WHEN unequal <> '' THEN 'differs' ELSE 'same' END AS state,
    if(state = 'differs', unequal, NULL) AS differing
FROM compared
