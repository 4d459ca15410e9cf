WITH split AS ({{ listing_fields }})
SELECT line.file_id, line.line_no, line.index_id, line.fetched_at,
    nullif(line.fields[list_position(header.names, 'symbol')], '') AS symbol,
    nullif(line.fields[list_position(header.names, 'name')], '') AS name,
    try_strptime(
        regexp_extract(
            line.fields[list_position(header.names, 'date_of_listing')], '^\d\d?-\w{3}-\d{4}$'),
        '%d-%b-%Y')::DATE AS date_of_listing,
    nullif(line.fields[list_position(header.names, 'isin_number')], '') AS isin_number
FROM split line
JOIN split header ON header.file_id = line.file_id AND header.line_no = 1
WHERE line.is_csv AND line.line_no > 1
    AND list_has_all(header.names, ['symbol', 'name', 'date_of_listing', 'isin_number'])
    AND trim(line.bare, {{ white_space }}) <> ''
    AND len(line.fields) <= len(header.names)
    AND symbol IS NOT NULL
