WITH {{ listing_snapshots }},
runs AS (
    SELECT index_id, symbol, name, isin_number, min(day) AS valid_from, max(day) AS day
    FROM (
        SELECT *, day_no - row_number() OVER (
            PARTITION BY index_id, symbol, name, isin_number ORDER BY day) AS run
        FROM snapshots)
    GROUP BY index_id, symbol, name, isin_number, run
)
SELECT index_id, symbol,
    row_number() OVER (PARTITION BY index_id, symbol ORDER BY valid_from)::INT AS version,
    name, isin_number, valid_from, next_day AS valid_to
FROM runs JOIN days USING (index_id, day)
