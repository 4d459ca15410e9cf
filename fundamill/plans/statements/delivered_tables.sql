-- Every delivered table once, in the shape that statement_chain reads.
SELECT DISTINCT {'stock_id': stock_id, 'variant': variant} AS page_key, section, headers, cell_rows,
    if(headers IS NULL OR cell_rows IS NULL, 'missing_table', NULL) AS error
FROM statement_tables
