-- Every day's decision for every security, and then a walk from one due day to the next.
WITH RECURSIVE pages AS ({{ fetched_pages }}),
tables AS ({{ page_tables }}), {{ statement_chain }},
days AS (
    SELECT unnest(generate_series(DATE '2024-04-01', DATE '2024-06-16', INTERVAL 1 DAY))::DATE
        AS run_date
), results AS (
    SELECT run_date, url, response_id, coalesce(verdict, 'bad_status') AS result
    FROM (
        SELECT run_date, url, max({'at': fetched_at, 'id': response_id}).id AS response_id
        FROM responses JOIN days ON fetched_at <= run_date + INTERVAL 12 HOUR
        GROUP BY run_date, url)
    LEFT JOIN verdicts ON page_key = response_id
), decisions AS MATERIALIZED (
    SELECT days.run_date, stock_id,
        if(main.result = 'doubtful', 'standalone', 'consolidated') AS variant,
        coalesce(if(variant = 'standalone', fallback.result, main.result), 'no_response')
            AS outcome,
        if(variant = 'standalone', fallback.response_id, main.response_id) AS page_key
    FROM stock_base CROSS JOIN days
    LEFT JOIN results main ON main.run_date = days.run_date
        AND main.url = 'https://example.com/company/' || symbol || '/consolidated/'
    LEFT JOIN results fallback ON fallback.run_date = days.run_date
        AND fallback.url = 'https://example.com/company/' || symbol || '/'
), due AS (
    SELECT stock_id, DATE '2024-04-01' AS run_date FROM stock_base
    UNION ALL
    SELECT stock_id, run_date + if(outcome = 'accepted', 15, 1)
    FROM due JOIN decisions USING (stock_id, run_date)
), runs AS (
    FROM due JOIN decisions USING (stock_id, run_date)
), counts AS (
    SELECT run_date, stock_id, count(*) FILTER (earlier IS NULL) AS inserted,
        count(*) FILTER (earlier <> value) AS updated
    FROM (
        SELECT *, lag(value) OVER (PARTITION BY stock_id, year, metric ORDER BY run_date) AS earlier
        FROM runs JOIN facts USING (page_key))
    GROUP BY ALL
)
SELECT run_date, stock_id, variant, outcome, page_key AS response_id,
    coalesce(inserted, 0) AS n_inserted, coalesce(updated, 0) AS n_updated
FROM runs LEFT JOIN counts USING (run_date, stock_id)
