WITH downloads AS (
    SELECT DISTINCT list_id, source_id, layout, body
    FROM endpoint_lists JOIN endpoint_sources USING (source_id)
), lined AS (
    SELECT *, [
        replace(replace(replace(regexp_replace(cells[1] || ':' || cells[2], '<[^>]*>', '', 'g'),
            '&nbsp;', chr(160)), '&amp;', '&'), '&nbsp;', '')
        FOR cells IN [
            regexp_extract_all(line, '(?s)<td[^>]*>(.*?)</td>', 1)
            FOR line IN string_split(regexp_extract(
                body, '(?s)<table class="table table-striped table-bordered">.*?(</table>|$)'),
                    '<tr>')
        ] IF len(cells) >= 2
    ] AS lines
    FROM downloads
), matched AS (
    SELECT list_id, source_id, regexp_extract_all(
        if(layout <> 'table', body, array_to_string(
            list_filter(lines, lambda line, place: list_position(lines, line) = place), chr(10))),
        '\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?') AS found
    FROM lined
)
SELECT list_id, generate_subscripts(found, 1)::INT AS pos, source_id, unnest(found) AS endpoint
FROM matched
