from datetime import date, datetime, timedelta

import pytest

from fundamill.errors import UsageError
from fundamill.plans.refresh.backfill import backfill_refreshes
from tests.builders import (
    OUTDATED,
    consolidated,
    page,
    security,
    standalone,
    with_sales,
    year,
)
from tests.helpers import recorded_scans, sorted_rows, stop_at_write

FIRST = page(with_sales("10", "15"))
RESTATED = page(with_sales("10", "16"))
NOON = datetime(2024, 4, 1, 12)


def _day(offset: int) -> date:
    return NOON.date() + timedelta(days=offset)


def _put_fetch_log(inputs):
    responses = [
        (consolidated("A"), 200, FIRST, NOON - timedelta(days=90)),
        (consolidated("A"), 200, page(with_sales("1", "1")), NOON + timedelta(days=3)),
        (consolidated("A"), 500, None, NOON + timedelta(days=15)),
        (consolidated("A"), 200, RESTATED, NOON + timedelta(days=16, microseconds=1)),
        (consolidated("B"), 200, page(OUTDATED), NOON + timedelta(hours=1)),
        (standalone("B"), 200, FIRST, NOON + timedelta(days=2)),
    ]
    inputs.put(
        stock_base=[security(1, "A"), security(2, "B")],
        responses=[
            (response_id, *response)
            for response_id, response in enumerate(responses, 1)
        ]
        * 2,
        page_archive=[(1, "lost", _day(0)), (9, "lost", _day(0))],
        yearly_financials=[year(1, 2024, sales=15.0), year(9, 2024, sales=1.0)],
    )


def _assert_rebuilt(inputs):
    assert sorted_rows(inputs.run(backfill_refreshes, last_day=_day(31))) == [
        (_day(0), 1, "consolidated", "accepted", 1, 20, 0),
        (_day(0), 2, "consolidated", "no_response", None, 0, 0),
        (_day(1), 2, "standalone", "no_response", None, 0, 0),
        (_day(2), 2, "standalone", "accepted", 6, 20, 0),
        (_day(15), 1, "consolidated", "bad_status", 3, 0, 0),
        (_day(16), 1, "consolidated", "bad_status", 3, 0, 0),
        (_day(17), 1, "consolidated", "accepted", 4, 0, 1),
        (_day(17), 2, "standalone", "accepted", 6, 0, 0),
    ]
    assert inputs.written("page_archive") == [
        (1, RESTATED, _day(17)),
        (2, FIRST, _day(17)),
    ]
    facts = inputs.written("yearly_facts")
    assert len(facts) == 40 and {(1, 2024, "sales", 16), (2, 2024, "sales", 15)} < set(
        facts
    )


def test_backfill_is_point_in_time_correct_and_idempotent(inputs):
    _put_fetch_log(inputs)
    for _ in range(2):
        _assert_rebuilt(inputs)
    with pytest.raises(UsageError, match="lies after"):
        inputs.run(backfill_refreshes, first_day=_day(1), last_day=_day(0))


def test_resumed_backfill_matches_uninterrupted_run(inputs):
    _put_fetch_log(inputs)
    for table, last_day_offset in (("backfill_progress", 1), ("page_archive", 20)):
        with stop_at_write(table):
            inputs.run(backfill_refreshes, last_day=_day(last_day_offset))
    _assert_rebuilt(inputs)


def test_page_becomes_stale_at_year_rollover(inputs):
    response = (1, consolidated("S1"), 200, page(OUTDATED), datetime(2023, 1, 1))
    inputs.put(stock_base=[security(1)], responses=[response])
    date_range = {"first_day": date(2023, 12, 20), "last_day": date(2024, 1, 5)}
    assert sorted_rows(
        inputs.run(backfill_refreshes, **date_range), "run_date", "variant", "outcome"
    ) == [
        (date(2023, 12, 20), "consolidated", "accepted"),
        (date(2024, 1, 4), "standalone", "no_response"),
        (date(2024, 1, 5), "standalone", "no_response"),
    ]


def test_facts_are_compared_only_when_page_changes(inputs):
    bodies = {0: FIRST, 10: FIRST, 25: RESTATED, 55: FIRST}
    responses = [
        (n, consolidated("S1"), 200, bodies[n], NOON + timedelta(days=n))
        for n in bodies
    ]
    inputs.put(stock_base=[security(1)], responses=responses)
    with recorded_scans("Exchange", "Generate") as plan_nodes:
        run_log_df = inputs.run(backfill_refreshes)
    assert sorted_rows(
        run_log_df, "run_date", "response_id", "n_inserted", "n_updated"
    ) == [
        (_day(0), 0, 20, 0),
        (_day(15), 10, 0, 0),
        (_day(30), 25, 0, 1),
        (_day(45), 25, 0, 0),
        (_day(60), 55, 0, 1),
        (_day(75), 55, 0, 0),
    ]
    assert (1, 2024, "sales", 15) in inputs.written("yearly_facts")
    run_fact_nodes = [
        node for node in plan_nodes if {"run_date", "metric"} <= set(node.columns)
    ]
    assert {(node.name, node.n_rows) for node in run_fact_nodes} == {
        ("Generate", 3 * 20)
    }
