WITH choices AS ({{ choose_statement }}), tables AS ({{ delivered_pages }}), {{ statement_chain }}
SELECT stock_id, year, metric, value, is_reported
FROM facts JOIN choices ON page_key.stock_id = stock_id AND page_key.variant = chosen
