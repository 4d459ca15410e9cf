WITH {{ listing_snapshots }},
only_holders AS (
    FROM snapshots QUALIFY count(*) OVER (PARTITION BY index_id, day, isin_number) = 1
)
SELECT a.index_id, b.day AS snapshot_date, a.isin_number, a.symbol AS old_symbol,
    b.symbol AS new_symbol
FROM only_holders a
JOIN only_holders b
    ON a.index_id = b.index_id AND a.next_day = b.day AND a.isin_number = b.isin_number
ANTI JOIN listed stayed
    ON stayed.index_id = a.index_id AND stayed.day = b.day AND stayed.symbol = a.symbol
ANTI JOIN listed known
    ON known.index_id = a.index_id AND known.day = a.day AND known.symbol = b.symbol
