WITH tables AS ({{ delivered_tables }}), {{ statement_chain }}
SELECT page_key.stock_id, page_key.variant, section, col_pos, kind, year, is_used FROM periods
