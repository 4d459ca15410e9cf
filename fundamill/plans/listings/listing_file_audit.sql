WITH files AS (
    SELECT file_id, index_id, is_csv, count(*) FILTER (line_no > 1) AS n_lines,
        coalesce(any_value(names), []) AS header
    FROM ({{ listing_fields }})
    GROUP BY ALL
), checked AS (
    SELECT *, [
        name FOR name IN ['date_of_listing', 'isin_number', 'name', 'symbol']
        IF is_csv AND NOT list_contains(header, name)
    ] AS absent
    FROM files
)
SELECT file_id, checked.index_id,
    CASE WHEN NOT is_csv THEN 'not_csv' WHEN len(absent) > 0 THEN 'missing_columns' ELSE 'ok' END
        AS verdict,
    nullif(array_to_string(absent, ','), '') AS missing, n_lines,
    count(symbol) AS n_records, count(DISTINCT symbol) AS n_symbols,
    count(symbol) - count(date_of_listing) AS n_undated
FROM checked LEFT JOIN ({{ read_listings }}) USING (file_id)
GROUP BY ALL
