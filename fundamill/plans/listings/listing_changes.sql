WITH {{ listing_snapshots }}
SELECT coalesce(a.index_id, b.index_id) AS index_id, coalesce(a.next_day, b.day) AS snapshot_date,
    coalesce(a.symbol, b.symbol) AS symbol,
    CASE WHEN a.symbol IS NULL THEN 'added' WHEN b.symbol IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    a.name AS old_name, b.name AS new_name, a.isin_number AS old_isin, b.isin_number AS new_isin
FROM (FROM snapshots WHERE next_day IS NOT NULL) a
FULL JOIN (FROM snapshots WHERE day_no > 1) b
    ON a.index_id = b.index_id AND a.symbol = b.symbol AND a.next_day = b.day
WHERE a.symbol IS DISTINCT FROM b.symbol OR a.name IS DISTINCT FROM b.name
    OR a.isin_number IS DISTINCT FROM b.isin_number
