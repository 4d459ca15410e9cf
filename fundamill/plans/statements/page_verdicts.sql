WITH tables AS ({{ delivered_pages }}), {{ statement_chain }}
SELECT page_key.stock_id, page_key.variant, verdict, failed_section FROM verdicts
