-- The five statement tables of every delivered page, present or not.
WITH delivered AS ({{ delivered_tables }})
SELECT page_key, section, headers, cell_rows,
    if(delivered.section IS NULL, 'missing_section', error) AS error
FROM (
    SELECT DISTINCT page_key,
        unnest(['profit-loss', 'balance-sheet', 'cash-flow', 'ratios', 'shareholding']) AS section
    FROM delivered)
LEFT JOIN delivered USING (page_key, section)
