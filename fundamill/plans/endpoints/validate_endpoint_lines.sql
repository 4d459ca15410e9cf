WITH pieces AS (
    SELECT list_id, generate_subscripts(lines, 1)::INT AS line_no,
        trim(unnest(lines), {{ white_space }}) AS line
    FROM (
        SELECT DISTINCT list_id, string_split(body, chr(10)) AS lines
        FROM endpoint_lists JOIN endpoint_sources USING (source_id)
        WHERE layout = 'text')
)
SELECT list_id, line_no, line,
    regexp_full_match(line, '\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?') AS is_valid,
    is_valid AND list_max(numbers[1:4]) <= 255 AND coalesce(numbers[5], 1) BETWEEN 1 AND 65535
        AS in_range
FROM (SELECT *, try_cast(regexp_extract_all(line, '\d+') AS INT[]) AS numbers FROM pieces)
WHERE line <> ''
