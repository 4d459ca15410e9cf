from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from fundamill.operators import keyed
from fundamill.plans.analytics.companies import growth_rates
from fundamill.plans.compaction import compact_tables
from fundamill.plans.refresh import archive, jobs, planning
from tests.builders import (
    HEADER,
    NOT_A_NUMBER,
    OUTDATED,
    SOURCES,
    STATEMENTS,
    consolidated,
    listing,
    log,
    page,
    search,
    security,
    standalone,
    with_sales,
    year,
)
from tests.helpers import (
    index_by_key,
    recorded_scans,
    sorted_rows,
    collect_plan_nodes,
    stop_at_write,
)

TODAY = date(2024, 6, 16)


def _put_securities_with_archive_dates(inputs):
    sectors = ["Energy", "Energy", "Energy", None, "Banks", "Banks"]
    days = [
        date(2024, 6, 1),
        date(2024, 6, 2),
        date(2024, 5, 17),
        date(2024, 5, 18),
        None,
    ]
    securities = [
        security(stock_id, sector=sector) for stock_id, sector in enumerate(sectors, 1)
    ]
    inputs.put(
        index_base=SOURCES,
        stock_base=[*securities, security(7, index_id=2, sector="Banks")],
        page_archive=[
            (stock_id, "é" * stock_id, day) for stock_id, day in enumerate(days, 2)
        ],
    )


def test_worklist_ranks_largest_backlog_first(inputs):
    _put_securities_with_archive_dates(inputs)
    rows = inputs.run(planning.sector_worklist).drop("urls").collect()
    assert rows == [
        (1, "Energy", 2, 1, "1,2"),
        (1, "Banks", 1, 2, "5"),
        (1, None, 1, 3, "4"),
        (2, "Banks", 1, 1, "7"),
    ]
    worklist = inputs.written("worklist", "stock_ids", "urls")
    assert worklist[0] == ([1, 2], [consolidated("S1"), consolidated("S2")])


def test_page_becomes_due_just_after_midnight(inputs):
    _put_securities_with_archive_dates(inputs)
    midnight = datetime(2024, 6, 16)
    queue = inputs.run(planning.refresh_queue, as_of=midnight, source="north")
    assert index_by_key(queue, "stock_id", "queue_pos") == {5: 1, 1: 2, 4: 3}


def test_refresh_calendar(inputs):
    _put_securities_with_archive_dates(inputs)
    assert sorted_rows(inputs.run(planning.refresh_calendar)) == [
        (1, None, 1, 0, None),
        (1, TODAY, 4, 1, 4),
        (1, date(2024, 6, 17), 1, 0, 5),
        (2, TODAY, 1, 1, 1),
    ]


def test_fresh_pages_are_exported_in_order(inputs, many_partitions):
    _put_securities_with_archive_dates(inputs)
    manifest = inputs.run(archive.export_fresh_pages)
    assert sorted_rows(manifest, "page_no", "stock_id", "html_chars") == [
        (1, 2, 2),
        (2, 3, 3),
        (3, 5, 5),
    ]
    exported = pq.read_table(inputs.store.written_path("fresh_pages"))
    assert exported["html"].to_pylist() == ["éé", "ééé", "ééééé"]


def test_refresh_falls_back_to_standalone_only_for_doubtful_pages(inputs):
    valid = (page(),)
    doubtful = (page(OUTDATED),)
    malformed = (page(NOT_A_NUMBER),)
    rate_limited = (page(), 429)
    cases = [
        (valid, malformed, "consolidated", "accepted"),
        (doubtful, valid, "standalone", "accepted"),
        (doubtful, doubtful, "standalone", "doubtful"),
        (doubtful, malformed, "standalone", "bad_number"),
        (doubtful, (None, None), "standalone", "bad_status"),
        (doubtful, None, "standalone", "no_response"),
        (rate_limited, valid, "consolidated", "bad_status"),
        (None, valid, "consolidated", "no_response"),
        (malformed, valid, "consolidated", "bad_number"),
        ((None,), valid, "consolidated", "missing_section"),
    ]
    responses = [
        (build_url(f"S{stock_id}"), *response)
        for stock_id, case in enumerate(cases)
        for build_url, response in zip((consolidated, standalone), case)
        if response
    ]
    securities = [security(stock_id) for stock_id in range(len(cases))]
    inputs.put(stock_base=securities, page_archive=[], responses=log(*responses))
    outcomes = index_by_key(
        inputs.run(jobs.refresh_outcomes), "stock_id", "variant", "outcome"
    )
    assert outcomes == {stock_id: case[2:] for stock_id, case in enumerate(cases)}
    assert inputs.written("accepted_securities", "stock_id") == [(0,), (1,)]
    assert len(inputs.written("rejects")) == len(cases) - 2


NEW_PAGE = page(with_sales("10", "15"))


def _put_market(inputs):
    """Seed two listings of one symbol, a security whose latest fetch failed, and one not yet due."""
    inputs.put(
        index_base=SOURCES,
        stock_base=[
            security(1, "A"),
            security(2, "A", 2),
            security(3, "B"),
            security(4, "C"),
        ],
        page_archive=[
            (1, "old", date(2024, 1, 1)),
            (4, "recent", TODAY),
            (9, "orphan", None),
        ],
        yearly_financials=[
            year(stock_id, 2023, sales=1.0, eps=2.0) for stock_id in (1, 3, 4, 9)
        ],
        responses=log(
            (consolidated("A"), page()),
            *[(consolidated(symbol), NEW_PAGE) for symbol in "ABCD"],
            (consolidated("B"), "", 500),
        ),
    )


def _assert_refreshed(inputs):
    facts = inputs.store.read("yearly_facts").filter(
        "year = 2023 AND metric IN ('sales', 'eps')"
    )
    assert sorted_rows(facts, "stock_id", "metric", "value") == [
        (1, "eps", 2),
        (1, "sales", 10),
        (2, "sales", 10),
        *[
            (stock_id, *fact)
            for stock_id in (3, 4, 9)
            for fact in (("eps", 2), ("sales", 1))
        ],
    ]
    assert inputs.written("page_archive") == [
        (1, NEW_PAGE, TODAY),
        (2, NEW_PAGE, TODAY),
        (4, "recent", TODAY),
        (9, "orphan", None),
    ]
    assert inputs.written("rejects") == [(3, "refresh", "bad_status")]


def test_second_refresh_retries_only_rejected_securities(inputs):
    _put_market(inputs)
    first_run = sorted_rows(inputs.run(jobs.refresh_fundamentals))
    _assert_refreshed(inputs)
    assert sorted_rows(inputs.run(jobs.refresh_fundamentals)) == first_run
    _assert_refreshed(inputs)
    assert inputs.written("load_counts", "index_id", "n_due") == [(1, 1), (2, 0)]
    growth = inputs.run(growth_rates).filter("year = 2024")
    assert index_by_key(growth, "stock_id", "sales_growth") == {1: 0.5, 2: 0.5}


@pytest.mark.parametrize("table", ["yearly_facts", "load_counts", "page_archive"])
def test_retry_after_failed_write_has_no_data_loss_or_duplicates(inputs, table):
    _put_market(inputs)
    before = sorted_rows(inputs.store.read("page_archive"))
    with stop_at_write(table):
        inputs.run(jobs.refresh_fundamentals)
    assert sorted_rows(inputs.store.read("page_archive")) == before
    inputs.run(jobs.refresh_fundamentals)
    _assert_refreshed(inputs)
    assert inputs.written("load_counts") == [
        (1, None, 3, 2, 1, 0, 1, len(NEW_PAGE), 20, 4),
        (2, None, 1, 1, 1, 0, 0, len(NEW_PAGE), 20, 4),
    ]


def test_resume_avoids_redundant_fact_scans_and_counts_without_window(
    inputs, many_partitions
):
    _put_market(inputs)
    with recorded_scans() as scans:
        resumed = inputs.run(jobs.resume_stopped_refresh)
    # Identify fact scans by row count: securities 1 and 2 have 41 facts; no other table has 41 rows.
    assert sum(scan.n_rows == 41 for scan in scans + collect_plan_nodes(resumed)) == 4
    assert collect_plan_nodes(resumed, "Window") == []
    assert index_by_key(resumed, "stock_id", "n_facts") == {1: 21, 2: 20, 4: 2, 9: 2}
    _assert_refreshed(inputs)


def test_resume_fact_counts_handle_nulls_duplicates_and_empty_pages(inputs):
    empty_page = page(dict.fromkeys(STATEMENTS, (["", "Mar 2023", "Mar 2024"], [])))
    bodies = {"S1": NEW_PAGE, "S2": empty_page, "S3": empty_page, "S4": None}
    inputs.put(
        stock_base=[*map(security, (1, 1, 2, 3, 4)), {"stock_id": 5}],
        page_archive=[
            (None, "no id", None),
            (4, None, date(2024, 1, 1)),
            *[(9, "", None)] * 2,
        ],
        yearly_financials=[
            year(stock_id, 2020, eps=1.0) for stock_id in (None, 1, 1, 2, 4, 9, 9)
        ],
        responses=log(
            *[(consolidated(symbol), body) for symbol, body in bodies.items()]
        )
        * 2,
    )
    counts = sorted_rows(inputs.run(jobs.resume_stopped_refresh), "stock_id", "n_facts")
    assert counts == [
        (None, 0),
        (1, 21),
        (1, 21),
        (2, 1),
        (3, 0),
        (4, 1),
        (9, 2),
        (9, 2),
    ]
    stored_counts = inputs.store.read("yearly_facts").groupBy("stock_id").count()
    assert sorted_rows(stored_counts) == [(None, 1), (1, 21), (2, 1), (4, 1), (9, 2)]


def test_reject_is_cleared_once_page_is_accepted(inputs):
    _put_market(inputs)
    inputs.run(jobs.refresh_fundamentals, source="north")
    assert inputs.written("page_archive", "stock_id") == [(1,), (4,), (9,)]
    inputs.put(
        responses=[(99, consolidated("B"), 200, NEW_PAGE, datetime(2024, 6, 16))]
    )
    inputs.run(jobs.refresh_fundamentals)
    assert inputs.written("rejects") == []


def test_new_listing_is_refreshed_in_same_run(inputs):
    _put_market(inputs)
    inputs.put(listing_lines=listing(1, HEADER, "D,Fetched", "E,Not fetched"))
    assert sorted_rows(inputs.run(jobs.load_then_refresh).filter("index_id = 1")) == [
        (1, "A", False, None, "accepted", 21, 2024),
        (1, "B", False, None, "bad_status", 2, 2023),
        (1, "C", False, None, "not_due", 2, 2023),
        (1, "D", True, None, "accepted", 20, 2024),
        (1, "E", True, None, "no_response", 0, None),
    ]
    assert set(inputs.written("rejects", "stage")) == {("profile",), ("refresh",)}


def test_load_then_refresh_merges_securities_once_and_counts_without_reading_pages(
    inputs,
):
    _put_market(inputs)
    hit = (
        50,
        search("D"),
        200,
        '[{"url": "/company/D/consolidated/"}]',
        datetime(2024, 6, 1),
    )
    inputs.put(listing_lines=listing(1, HEADER, "D,Fetched"), responses=[hit])
    with recorded_scans("Scan", "Window") as plan_nodes:
        result = inputs.run(jobs.load_then_refresh)
    plan_nodes += collect_plan_nodes(result, "Scan", "Window")
    assert sum(node.name == "Window" for node in plan_nodes) == 1
    assert sum("html" in node.columns for node in plan_nodes) == 1
    assert sorted_rows(result.filter("is_new")) == [
        (1, "D", True, "Oil & Gas", "accepted", 20, 2024)
    ]


def test_load_then_refresh_counts_handle_nulls_duplicates_and_empty_pages(inputs):
    empty_page = page(dict.fromkeys(STATEMENTS, (["", "Mar 2023", "Mar 2024"], [])))
    bodies = {"S1": NEW_PAGE, "S2": empty_page, "S3": None}
    inputs.put(
        index_base=SOURCES,
        listing_lines=[],
        stock_base=[
            *map(security, (1, 1, 2, 3)),
            (4, 1, None),
            security(5, "S1", index_id=2),
        ],
        page_archive=[],
        yearly_financials=[],
        responses=log(
            *[(consolidated(symbol), body) for symbol, body in bodies.items()]
        )
        * 2,
    )
    assert sorted_rows(
        inputs.run(jobs.load_then_refresh, source="north"), "outcome", "n_facts"
    ) == [
        ("accepted", 0),
        *[("accepted", 20)] * 4,
        ("missing_section", 0),
        ("no_response", 0),
        ("not_due", 0),
    ]
    n_chars = 2 * len(NEW_PAGE) + len(empty_page)
    assert inputs.written("load_counts") == [(1, None, 5, 5, 3, 0, 2, n_chars, 40, 8)]


def test_replay_backfills_facts_from_fresh_pages(inputs):
    stale_date = date(2024, 5, 17)
    inputs.put(
        page_archive=[
            (1, NEW_PAGE, TODAY),
            (2, NEW_PAGE, stale_date),
            (3, None, TODAY),
        ],
        yearly_financials=[year(1, 2023, sales=1.0, roce=12.0005, eps=2.0)],
    )
    assert sorted_rows(inputs.run(archive.archive_fact_gaps))[0] == (
        1,
        "accepted",
        20,
        18,
        1,
    )
    replayed = (
        inputs.run(archive.replay_archive).groupBy("stock_id", "replayed").count()
    )
    assert sorted_rows(replayed) == [(1, False, 1), (1, True, 20)]
    assert inputs.written("rejects") == [(3, "replay", "missing_section")]
    assert inputs.store.written_path("page_archive") is None
    assert sorted_rows(inputs.run(archive.archive_fact_gaps)) == [
        (1, "accepted", 20, 0, 0),
        (2, "accepted", 20, 20, 0),
        (3, "missing_section", 0, 0, 0),
    ]


@pytest.mark.parametrize("max_broadcast", [0, 10], ids=["shuffled", "broadcast"])
def test_refresh_writes_only_refreshed_securities(inputs, monkeypatch, max_broadcast):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", max_broadcast)
    inputs.put(
        stock_base=[security(stock_id) for stock_id in range(100)],
        page_archive=[(n, "page", None if n else date(2024, 1, 1)) for n in range(100)],
        yearly_financials=[
            year(stock_id, 2023, sales=1.0, eps=2.0) for stock_id in range(100)
        ],
    )
    for i, sales in enumerate(("5", "6")):
        as_of = datetime(2024, 6 + i, 16)
        body = page(with_sales(sales, ""))
        inputs.put(responses=[(i, consolidated("S0"), 200, body, as_of)])
        result_rows = sorted_rows(inputs.run(jobs.refresh_fundamentals, as_of=as_of))
        for table, n_rows in (("yearly_facts", 21), ("page_archive", 1)):
            assert len(pq.read_table(inputs.store.written_path(table))) == n_rows
    facts = inputs.written("yearly_facts")
    pages = inputs.written("page_archive")
    assert (
        facts == result_rows
        and len(facts) == 21 + 99 * 2
        and (0, 2023, "sales", 6) in facts
    )
    assert len(pages) == 100 and pages[0][2] == date(2024, 7, 16)

    n_parts = dict(sorted_rows(inputs.run(compact_tables)))
    assert n_parts == {"newest_responses": 1, "page_archive": 2, "yearly_facts": 2}
    assert (inputs.written("yearly_facts"), inputs.written("page_archive")) == (
        facts,
        pages,
    )
    assert inputs.store.n_parts("yearly_facts") == 0


def test_publish_overwrites_supplied_columns_and_preserves_all_rows(inputs):
    order_book = {"ratios": (["", "Mar 2023", "Mar 2024"], [["Order Book", "1", "2"]])}
    inputs.put(
        stock_base=[security(1), security(2)],
        page_archive=[],
        yearly_financials=[
            year(1, 2010),
            year(1, 2023, sales=1.0, eps=2.0),
            year(9, 2023),
        ],
        responses=log((consolidated("S1"), page(with_sales("", "15") | order_book))),
    )
    columns = "stock_id", "year", "sales", "eps", "refreshed", "n_other_metrics"
    assert sorted_rows(inputs.run(jobs.publish_yearly_table), *columns) == [
        (1, 2010, None, None, False, 0),
        *[(1, yr, 0, None, True, 1) for yr in (2021, 2022)],
        (1, 2023, 0, 2, True, 1),
        (1, 2024, 15, None, True, 1),
        (9, 2023, None, None, False, 0),
    ]
    assert inputs.written("metrics_without_column") == [("order_book", 1, 4)]
    first_run = inputs.written("yearly_financials")

    inputs.put(
        responses=[(9, consolidated("S2"), 200, NEW_PAGE, datetime(2024, 6, 16))]
    )
    with stop_at_write("yearly_financials"):
        inputs.run(jobs.publish_yearly_table)
    assert inputs.written("yearly_financials") == first_run
    republished = inputs.run(jobs.publish_yearly_table).drop(
        "refreshed", "n_other_metrics"
    )
    assert sorted_rows(republished.filter("stock_id <> 2")) == first_run
    assert sorted_rows(republished.filter("stock_id = 2 AND year = 2024"), "sales") == [
        (15,)
    ]


def test_retried_publish_produces_same_report_as_uninterrupted_run(inputs):
    order_book = {"ratios": (["", "Mar 2023", "Mar 2024"], [["Order Book", "1", "2"]])}
    responses = log((consolidated("S1"), page(order_book)))
    inputs.put(
        stock_base=[security(1)],
        page_archive=[],
        yearly_financials=[],
        responses=responses,
    )
    with stop_at_write("yearly_financials"):
        inputs.run(jobs.publish_yearly_table)
    assert (
        sorted_rows(inputs.run(jobs.publish_yearly_table), "refreshed") == [(True,)] * 5
    )
    assert inputs.written("metrics_without_column") == [("order_book", 1, 5)]
