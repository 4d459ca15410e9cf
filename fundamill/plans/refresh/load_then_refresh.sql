WITH loaded AS MATERIALIZED (
    SELECT *, stock_id NOT IN (SELECT stock_id FROM stock_base) AS is_new
    FROM ({{ load_securities }})
)
FROM (
    WITH stock_base AS (FROM loaded)
    SELECT index_id, symbol, is_new, sector, coalesce(outcome, 'not_due') AS outcome,
        count(metric) AS n_facts, max(year) AS last_year
    FROM stock_base
    LEFT JOIN ({{ refresh_outcomes }}) USING (stock_id)
    LEFT JOIN ({{ refresh_fundamentals }}) USING (stock_id)
    GROUP BY ALL)
