from datetime import datetime
from fundamill.plans.statements import aliases, checks, merges, reviews
from tests.builders import (
    NOT_A_NUMBER,
    OUTDATED,
    STATEMENTS,
    statement_table_rows,
    with_sales,
    year,
)
from tests.helpers import index_by_key, sorted_rows

RECENT_HEADERS = ["", "Mar 2023", "Mar 2024"]


def _cash_flow(*periods: str) -> dict:
    return {"cash-flow": (["", *periods], [["Net Cash Flow", "-5", "7"]])}


VERDICT_CASES = [
    ({}, ("accepted", None)),
    (OUTDATED, ("doubtful", "cash-flow")),
    (_cash_flow("Mar 2024", "TTM"), ("doubtful", "cash-flow")),
    (_cash_flow("Mar 2025", "Mar 2026"), ("doubtful", "cash-flow")),
    (_cash_flow("Mar 2024", "Jun 2024"), ("accepted", None)),
    (_cash_flow("Mar 2023", "Mar 2024", "Notes"), ("accepted", None)),
    (_cash_flow("Mar 2023", "Mar 2024", "TTM"), ("short_row", "cash-flow")),
    ({"shareholding": None}, ("missing_section", "shareholding")),
    ({"ratios": (RECENT_HEADERS, None)}, ("missing_table", "ratios")),
    ({**OUTDATED, "ratios": None}, ("doubtful", "cash-flow")),
    ({**OUTDATED, "profit-loss": None}, ("missing_section", "profit-loss")),
    (NOT_A_NUMBER, ("bad_number", "ratios")),
    ({"ratios": ([""], [["ROCE", "surplus"]])}, ("bad_number", "ratios")),
    ({"shareholding": (["", "2020"], [["Retail"]])}, ("short_row", "shareholding")),
    ({"shareholding": ([], [["Sales"]])}, ("duplicate_metric", None)),
    (
        {"ratios": (RECENT_HEADERS, [["+", "junk"], [None], None, []])},
        ("accepted", None),
    ),
]


def test_first_validation_failure_determines_verdict(inputs):
    tables = [
        row
        for i, (case, _) in enumerate(VERDICT_CASES)
        for row in statement_table_rows(i, case)
    ]
    result = inputs.put(statement_tables=tables * 2).run(checks.page_verdicts)
    expected = {i: verdict for i, (_, verdict) in enumerate(VERDICT_CASES)}
    assert index_by_key(result, "stock_id", "verdict", "failed_section") == expected


def test_recency_check_is_relative_to_as_of_date(inputs):
    inputs.put(statement_tables=statement_table_rows(1))
    verdicts = inputs.run(checks.page_verdicts, as_of=datetime(2026, 1, 1))
    assert sorted_rows(verdicts, "verdict") == [("doubtful",)]


def test_falls_back_to_standalone_only_for_doubtful_verdict(inputs):
    inputs.put(
        statement_tables=[
            *statement_table_rows(1),
            *statement_table_rows(2, OUTDATED),
            *statement_table_rows(3, OUTDATED),
            *statement_table_rows(4, NOT_A_NUMBER),
            *[
                row
                for stock_id in (1, 2, 4, 5)
                for row in statement_table_rows(stock_id, variant="standalone")
            ],
            (6, "consolidated", "quarters", RECENT_HEADERS, []),
        ]
    )
    assert sorted_rows(inputs.run(checks.choose_statement)) == [
        (1, "accepted", "accepted", "accepted", "consolidated"),
        (2, "doubtful", "accepted", "accepted", "standalone"),
        (3, "doubtful", "no_response", "no_response", None),
        (4, "bad_number", "accepted", "bad_number", None),
        (5, "no_response", "accepted", "no_response", None),
        (6, "missing_section", "no_response", "missing_section", None),
    ]
    assert inputs.written("rejects", "stock_id") == [(3,), (4,), (5,), (6,)]


def test_sections_are_aligned_on_all_years_of_the_page(inputs):
    wide = inputs.put(statement_tables=statement_table_rows(1)).run(merges.pivot_yearly)
    metrics = [
        "sales",
        "opm",
        "reserves",
        "net_cash_flow",
        "roce",
        "no_of_shareholders",
        "eps",
    ]
    assert sorted_rows(wide, "year", *metrics) == [
        (2021, 0, 0, 0, 0, 0, 123456, None),
        (2022, 0, 0, 50, 0, 0, 0, None),
        (2023, 1000, 10, 65, -5, 12, 0, None),
        (2024, 1200, 0, 0, 7, 14, 0, None),
        (2025, 1250, -2.5, 0, 0, 0, 0, None),
    ]
    fact_counts = inputs.run(merges.align_yearly_facts).groupBy("is_reported").count()
    assert sorted_rows(fact_counts) == [(False, 18), (True, 12)]


def test_unrecognized_header_does_not_shift_other_columns(inputs):
    table = (
        ["", "Mar 2022", "Dec 2022 9m", "Sep 2023"],
        [["Reserves", "50", "60", "65", "99"]],
    )
    facts = inputs.put(
        statement_tables=statement_table_rows(1, {"balance-sheet": table})
    ).run(merges.align_yearly_facts)
    reserves = facts.filter("metric = 'reserves' AND value <> 0")
    assert sorted_rows(reserves, "year", "value") == [(2022, 50), (2023, 65)]


def _put_revision(inputs):
    stored = [
        year(1, 2020, sales=5.0),
        year(1, 2023, sales=9.0, eps=4.0, roce=12.0, reserves=64.0),
    ]
    inputs.put(
        statement_tables=statement_table_rows(1, with_sales("", "11")),
        yearly_financials=stored,
    )
    return (
        "year IN (2020, 2023) AND metric IN ('sales', 'eps', 'roce', 'net_cash_flow')"
    )


def test_upsert_overwrites_only_supplied_facts(inputs):
    predicate = _put_revision(inputs)
    merged = inputs.run(merges.upsert_yearly_facts)
    assert sorted_rows(merged.filter(predicate)) == [
        (1, 2020, "sales", 5, "kept"),
        (1, 2023, "eps", 4, "kept"),
        (1, 2023, "net_cash_flow", -5, "inserted"),
        (1, 2023, "roce", 12, "unchanged"),
        (1, 2023, "sales", 0, "updated"),
    ]
    assert inputs.written("years_loaded") == [(1, 4)]
    for job in (merges.upsert_yearly_facts, merges.unpivot_financials):
        assert sorted_rows(inputs.run(job).drop("change")) == sorted_rows(
            merged.drop("change")
        )


def test_upsert_reported_facts_preserves_stored_values_for_blank_cells(inputs):
    _put_revision(inputs)
    assert sorted_rows(
        inputs.run(reviews.fact_restatements), "metric", "kind", "relative_change"
    ) == [
        ("reserves", "restated", 1 / 64),
        ("sales", "wiped", -1),
    ]
    merged = inputs.run(merges.upsert_reported_facts).filter("metric = 'sales'")
    assert sorted_rows(merged, "year", "value", "origin") == [
        (2020, 5, "stored"),
        (2023, 9, "stored"),
        (2024, 11, "incoming"),
    ]


def test_aliases_match_by_value_or_name_and_exclude_cooccurring_metrics(inputs):
    tables, stored = [], []
    for stock_id in range(1, 6):
        sales = str(100 * stock_id)
        reserves = str(7 * stock_id)
        rows = [
            ["Turnover", sales, sales],
            ["Depreciations", "3", "3"],
            ["Lease Dues", "1", "1"],
        ]
        balance = [
            ["Reserves", reserves, reserves],
            ["Free Reserves", reserves, reserves],
        ]
        tables += statement_table_rows(
            stock_id,
            {
                "profit-loss": (RECENT_HEADERS, rows),
                "balance-sheet": (RECENT_HEADERS, balance),
            },
        )
        stored.append(
            year(stock_id, 2023, sales=101.0 * stock_id, reserves=7.0 * stock_id)
        )
    inputs.put(statement_tables=tables, yearly_financials=stored)
    assert index_by_key(
        inputs.run(aliases.suggest_metric_aliases), "metric", "suggested_metric"
    ) == {
        "turnover": "sales",
        "depreciations": "depreciation",
        "lease_dues": None,
        "free_reserves": None,
    }


def test_metric_catalog_counts_rows_in_every_section(inputs):
    quarterly_tables = [
        (stock_id, "standalone", "quarters", [], [["Sales"], ["Sales+"]])
        for stock_id in (1, 2)
    ]
    inputs.put(statement_tables=(quarterly_tables + statement_table_rows(1)) * 2)
    catalog = inputs.run(reviews.metric_catalog)
    assert catalog.count() == 1 + sum(len(rows) for _, rows in STATEMENTS.values())
    assert sorted_rows(catalog.filter("section = 'quarters'")) == [
        ("quarters", "sales", 4, 2, 2, "Sales", True)
    ]
