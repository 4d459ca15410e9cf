WITH tables AS ({{ delivered_tables }}), {{ statement_chain }}
SELECT page_key.stock_id, page_key.variant, section, row_pos, col_pos, metric, kind, value
    FROM cells
