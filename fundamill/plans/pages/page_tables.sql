-- The five statement tables of each row of pages(page_key, html). Nesting is not followed.
WITH located AS (
    SELECT page_key, section,
        nullif(regexp_extract(
            shown, '(?is)<section[^>]*\sid=["'']?' || section || '["''\s>].*?(</section>|$)'), '')
            AS in_section,
        if(section <> 'shareholding', in_section, nullif(regexp_extract(
            in_section, '(?is)<div[^>]*\sid=["'']?yearly-shp["''\s>].*?(</div>|$)'), '')) AS in_tab,
        regexp_extract(
            in_tab, '(?is)<table[^>]*class=[^>]*?["''\s]data-table["''\s].*?(</table>|$)')
            AS in_table,
        regexp_extract(in_table, '(?is)<thead.*?(</thead>|$)') AS head,
        regexp_extract(in_table, '(?is)<tbody.*?(</tbody>|$)') AS body,
        CASE WHEN in_section IS NULL THEN 'missing_section' WHEN in_tab IS NULL THEN 'missing_tab'
            WHEN head = '' OR body = '' THEN 'missing_table' END AS error
    FROM (
        SELECT page_key, regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g')
            AS shown,
            unnest(['profit-loss', 'balance-sheet', 'cash-flow', 'ratios', 'shareholding'])
                AS section
        FROM pages)
), split AS (
    SELECT *, CASE WHEN error IS NULL THEN [
        [
            array_to_string([
                trim(replace(replace(node, '&nbsp;', chr(160)), '&amp;', '&'), {{ white_space }})
                FOR node IN regexp_split_to_array(cell, '<[^>]*>')
            ], '')
            FOR cell IN regexp_split_to_array(line, '(?i)<t[dh](\s[^>]*)?>')[2:]
        ]
        FOR line IN [head] || regexp_split_to_array(body, '(?i)<tr(\s[^>]*)?>')[2:]
    ] END AS lines
    FROM located
)
SELECT page_key, section, lines[1] AS headers, lines[2:] AS cell_rows, error FROM split
