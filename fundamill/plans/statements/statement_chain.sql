-- From tables(page_key, section, headers, cell_rows, error) to verdicts and facts, step by step.
written_periods AS (
    SELECT page_key, section, col_pos, trim(coalesce(header, ''), {{ white_space }}) AS text,
        nullif(regexp_extract(text, '(?:^| )(\d{1,9})$', 1), '')::INT AS number,
        CASE WHEN text = '' THEN 'blank' WHEN number IS NOT NULL THEN 'year'
            WHEN text = 'TTM' THEN 'ttm' ELSE 'unknown' END AS kind
    FROM (
        SELECT page_key, section, unnest(headers) AS header,
            (generate_subscripts(headers, 1) - 1)::INT AS col_pos
        FROM tables)
    WHERE col_pos > 0
), periods AS (
    SELECT *, year IS NOT NULL AND col_pos = max(col_pos) OVER (PARTITION BY page_key, section,
        year)
        AS is_used
    FROM (
        SELECT page_key, section, col_pos, kind,
            if(kind = 'ttm', max(number) OVER (PARTITION BY page_key, section) + 1, number) AS year
        FROM written_periods)
), metric_rows AS (
    SELECT page_key, section, row_pos, texts,
        translate(trim(translate(texts[1], '+%,', ''), {{ white_space }}), ' .', '_') AS name,
        lower(CASE name WHEN 'Revenue' THEN 'Sales' WHEN 'Financing_Profit' THEN 'Operating_Profit'
            WHEN 'Financing_Margin' THEN 'OPM' ELSE name END) AS metric
    FROM (
        SELECT page_key, section, unnest(cell_rows) AS texts,
            generate_subscripts(cell_rows, 1)::INT AS row_pos
        FROM tables)
    WHERE name <> ''
), cells AS (
    SELECT page_key, section, row_pos, col_pos, metric,
        trim(translate(coalesce(cell, ''), '+%,', ''), {{ white_space }}) AS text,
        CASE WHEN text = '' THEN 'blank'
            WHEN regexp_full_match(text, '-?(\d+\.?\d*|\.\d+)([eE]-?\d+)?')
                AND isfinite(try_cast(text AS DOUBLE)) THEN 'number'
            ELSE 'bad' END AS kind,
        CASE kind WHEN 'blank' THEN 0 WHEN 'number' THEN try_cast(text AS DOUBLE) END AS value
    FROM (
        SELECT page_key, section, row_pos, metric, unnest(texts) AS cell,
            (generate_subscripts(texts, 1) - 1)::INT AS col_pos
        FROM metric_rows)
    WHERE col_pos > 0
), quality AS (
    SELECT page_key, section, coalesce(year_count, 0)::INT AS n_years,
        coalesce(is_recent, false) AS has_recent,
        CASE WHEN error IS NOT NULL THEN error WHEN has_bad THEN 'bad_number'
            WHEN shortest < needed THEN 'short_row'
            WHEN n_years < 2 OR NOT has_recent THEN 'doubtful' END AS problem
    FROM tables
    LEFT JOIN (
        SELECT page_key, section, count(*) FILTER (kind = 'year') AS year_count,
            bool_or(kind = 'year' AND year IN (2023, 2024)) AS is_recent,
            max(col_pos) FILTER (kind IN ('year', 'ttm')) AS needed
        FROM periods GROUP BY ALL) USING (page_key, section)
    LEFT JOIN (SELECT page_key, section, min(len(texts)) - 1 AS shortest
        FROM metric_rows GROUP BY ALL)
        USING (page_key, section)
    LEFT JOIN (SELECT page_key, section, bool_or(kind = 'bad') AS has_bad FROM cells GROUP BY ALL)
        USING (page_key, section)
), verdicts AS (
    SELECT page_key, coalesce(problem, if(repeats, 'duplicate_metric', 'accepted')) AS verdict,
        section AS failed_section
    FROM (SELECT DISTINCT page_key FROM tables)
    LEFT JOIN (
        FROM quality
        WHERE problem IS NOT NULL AND NOT (section = 'shareholding' AND problem = 'doubtful')
        QUALIFY row_number() OVER (PARTITION BY page_key ORDER BY list_position(
            ['profit-loss', 'balance-sheet', 'cash-flow', 'ratios', 'shareholding'], section)) = 1
    ) USING (page_key)
    LEFT JOIN (
        SELECT page_key, count(*) > count(DISTINCT metric) AS repeats FROM metric_rows GROUP BY ALL
    ) USING (page_key)
), facts AS (
    SELECT page_key, year, metric, coalesce(value, 0) AS value,
        coalesce(is_number, false) AS is_reported
    FROM (SELECT page_key FROM verdicts WHERE verdict = 'accepted')
    JOIN (SELECT DISTINCT page_key, year FROM periods WHERE is_used) USING (page_key)
    JOIN metric_rows USING (page_key)
    LEFT JOIN (
        SELECT page_key, year, metric, value, cells.kind = 'number' AS is_number
        FROM cells JOIN periods USING (page_key, section, col_pos)
        WHERE is_used) USING (page_key, year, metric)
)
