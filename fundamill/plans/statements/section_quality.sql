WITH tables AS ({{ delivered_pages }}), {{ statement_chain }}
SELECT page_key.stock_id, page_key.variant, section, n_years, has_recent, problem FROM quality
