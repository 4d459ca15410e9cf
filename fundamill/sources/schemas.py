"""Explicit schemas for the tables that jobs read. Schema inference is not used."""

# Metric columns of the wide yearly table, grouped by financial statement.
PROFIT_AND_LOSS = (
    "sales expenses operating_profit opm other_income interest depreciation profit_before_tax "
    "net_profit eps dividend_payout"
)
BALANCE_SHEET = (
    "equity_capital reserves borrowings other_liabilities total_liabilities fixed_assets "
    "other_assets total_assets"
)
CASH_FLOW = "operating_cash_flow investing_cash_flow financing_cash_flow net_cash_flow"
RATIOS = "debtor_days roce roe"
SHAREHOLDING = "promoters institutions retail no_of_shareholders"
METRICS = (
    f"{PROFIT_AND_LOSS} {BALANCE_SHEET} {CASH_FLOW} {RATIOS} {SHAREHOLDING}".split()
)

_FETCH_LOG_SCHEMA = (
    "response_id BIGINT, url STRING, status INT, body STRING, fetched_at TIMESTAMP_NTZ"
)

SCHEMAS = {
    "index_base": (
        "index_id BIGINT, name STRING, link STRING, linktype STRING, country STRING, "
        "modifiedon DATE"
    ),
    "listing_lines": (
        "file_id BIGINT, index_id BIGINT, fetched_at TIMESTAMP_NTZ, line_no INT, line STRING"
    ),
    "stock_base": (
        "stock_id BIGINT, index_id BIGINT, symbol STRING, name STRING, date_of_listing DATE, "
        "isin_number STRING, sector STRING, industry STRING, about STRING"
    ),
    "responses": _FETCH_LOG_SCHEMA,
    "preview_responses": _FETCH_LOG_SCHEMA,
    "page_archive": "stock_id BIGINT, html STRING, modifiedon DATE",
    "statement_tables": (
        "stock_id BIGINT, variant STRING, section STRING, headers ARRAY<STRING>, "
        "cell_rows ARRAY<ARRAY<STRING>>"
    ),
    "yearly_financials": (
        "stock_id BIGINT, year INT, "
        + ", ".join(f"{metric} DOUBLE" for metric in METRICS)
    ),
    "endpoint_sources": "source_id BIGINT, url STRING, protocol STRING, layout STRING",
    "endpoint_lists": "list_id BIGINT, source_id BIGINT, fetched_at TIMESTAMP_NTZ, body STRING",
    "endpoint_probes": (
        "probe_id BIGINT, endpoint STRING, protocol STRING, probed_at TIMESTAMP_NTZ, ok BOOLEAN, "
        "time_taken DOUBLE, failure STRING"
    ),
}

# Long-format fact table (stock_id, year, metric, value) derived from `yearly_financials`.
FACTS = "yearly_facts"
# State tables persisted between runs to avoid recomputation.
NEWEST_RESPONSES = "newest_responses"
INDEXED_FILES = "indexed_response_files"
REJECTED_RESPONSES = "rejected_responses"
LAST_STOCK_ID = "last_stock_id"
LEDGER = "refresh_ledger"

INTERNAL_SCHEMAS = {
    FACTS: "stock_id BIGINT, year INT, metric STRING, value DOUBLE",
    NEWEST_RESPONSES: (
        "response_id BIGINT, url STRING, status INT, fetched_at TIMESTAMP_NTZ, file_id BIGINT"
    ),
    INDEXED_FILES: "file_id BIGINT",
    REJECTED_RESPONSES: "response_id BIGINT, verdict STRING, year INT, gate_version INT",
    LAST_STOCK_ID: "stock_id BIGINT",
    LEDGER: (
        "run_date DATE, stock_id BIGINT, variant STRING, outcome STRING, response_id BIGINT, "
        "n_inserted BIGINT, n_updated BIGINT"
    ),
}

# Append-only tables and their deduplication keys.
LOG_KEYS = {
    "listing_lines": ["file_id", "line_no"],
    "responses": ["response_id"],
    "preview_responses": ["response_id"],
    "endpoint_lists": ["list_id"],
    "endpoint_probes": ["probe_id"],
    NEWEST_RESPONSES: ["response_id"],
    REJECTED_RESPONSES: ["response_id", "year", "gate_version"],
    LEDGER: ["run_date", "stock_id"],
}
