WITH {{ refresh_decisions }}
SELECT stock_id, variant, outcome, page_key AS response_id FROM decisions
