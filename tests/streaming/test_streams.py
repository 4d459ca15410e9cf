import shutil
from functools import partial
from hashlib import sha256
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fundamill.catalog import jobs
from fundamill.operators import skew
from fundamill.plans.imports import import_listing_files
from fundamill.plans.listings.files import read_listings
from fundamill.streaming import fetches, listings, pages, probes
from fundamill.streaming.sinks import UpsertTable
from tests.builders import (
    HEADER,
    NOT_A_NUMBER,
    SOURCES,
    at,
    consolidated,
    listing,
    page,
    security,
    standalone,
    with_sales,
)
from tests.helpers import (
    assert_matches_sql,
    recorded_scans,
    sorted_rows,
    collect_plan_nodes,
    run_concurrently,
)

URL = consolidated("A")

# Maps each streaming job to the last table it writes in a micro-batch.
STREAMS = {
    "stream_fundamentals": "rejected_pages",
    "stream_last_good_pages": "last_good_pages",
    "stream_fetch_health": "fetch_health",
    "stream_retry_sessions": "retry_slots",
    "stream_fallback_pairs": "fallback_pairs",
    "stream_new_securities": "new_securities",
    "stream_endpoint_status": "endpoint_status",
}


@pytest.fixture(scope="module")
def resumed(request, spark, samples, tmp_path_factory):
    """Fail each stream right after it writes its second batch, restart it and return the results."""
    original_upsert = UpsertTable.upsert
    interrupted_tables = set()
    output_dir = tmp_path_factory.mktemp("resumed")

    def upsert_then_fail_once(table: UpsertTable, df, batch_id: int) -> None:
        original_upsert(table, df, batch_id)
        if batch_id == 1 and table.name in set(STREAMS.values()) - interrupted_tables:
            interrupted_tables.add(table.name)
            raise InterruptedError("stopped by the test")

    def fail_and_restart(name: str):
        run_job = partial(
            jobs()[name], spark, str(samples / "sf0.001"), str(output_dir / name)
        )
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_job()
        return run_job()

    with patch.object(UpsertTable, "upsert", upsert_then_fail_once):
        return run_concurrently(request, fail_and_restart)


@pytest.mark.parametrize("name", STREAMS)
def test_failure_between_batch_write_and_commit_creates_no_duplicates(
    resumed, samples, name
):
    assert_matches_sql(resumed[name].result(), name, samples / "sf0.001")


def test_late_row_merges_two_sessions(inputs):
    separate_sessions = [(1, URL, 429, None, at(0)), (2, URL, 200, "", at(10))]
    next_session = (3, URL, None, None, at(15, microseconds=1))
    assert (
        inputs.put(responses=[*separate_sessions, next_session])
        .run(fetches.stream_retry_sessions)
        .count()
        == 3
    )
    inputs.put(responses=[(4, URL, 503, None, at(5)), *separate_sessions])
    assert sorted_rows(inputs.run(fetches.stream_retry_sessions)) == [
        (URL, at(0), at(10), 3, 2, True),
        (URL, next_session[4], next_session[4], 1, 1, False),
    ]


def test_late_and_duplicate_rows_count_once_in_their_event_time_window(inputs):
    on_time = [(1, URL, 200, None, at(0)), (2, URL, 429, None, at(days=5))]
    inputs.put(responses=on_time).run(fetches.stream_fetch_health)
    late = [
        (3 + n, URL, status, None, at(59.99))
        for n, status in enumerate([503, None, 404])
    ]
    assert sorted_rows(
        inputs.put(responses=on_time + late).run(fetches.stream_fetch_health)
    ) == [
        (at(0), "consolidated", 4, 1, 0, 1, 1, 1, 0.25),
        (at(days=5), "consolidated", 1, 0, 1, 0, 0, 0, 0),
    ]


def test_fallback_is_matched_when_it_arrives_before_consolidated_page(inputs):
    fetch_times = [
        at(4, seconds=-0.5),
        at(4),
        at(6, seconds=0.25),
        at(9),
        at(9, microseconds=1),
    ]
    fallbacks = [
        (n, standalone("A"), None, None, time) for n, time in enumerate(fetch_times)
    ]
    assert inputs.put(responses=fallbacks).run(fetches.stream_fallback_pairs).isEmpty()
    inputs.put(
        responses=[(10, URL, 200, None, at(4)), (11, URL, 429, None, at(4)), *fallbacks]
        * 2
    )
    assert sorted_rows(inputs.run(fetches.stream_fallback_pairs)) == [
        (10, 1, "A", None, 0),
        (10, 2, "A", None, 120.25),
        (10, 3, "A", None, 300),
    ]


def test_late_older_page_inserts_facts_without_overwriting(inputs):
    newer_page = page(with_sales("10", "15"))
    invalid_page = page(NOT_A_NUMBER)
    inputs.put(
        stock_base=[security(1, "A")], responses=[(1, URL, 200, newer_page, at(5))]
    )
    inputs.run(pages.stream_fundamentals)
    inputs.run(pages.stream_last_good_pages)
    inputs.put(
        responses=[(2, URL, 200, page(), at(1)), (3, URL, 200, invalid_page, at(2))]
    )
    inputs.put(responses=[(4, URL, 200, "", at(8)), (5, URL, 500, page(), at(9))])
    sales_df = inputs.run(pages.stream_fundamentals).filter(
        "metric = 'sales' AND year > 2022"
    )
    assert sorted_rows(sales_df, "year", "value", "response_id") == [
        (2023, 10, 1),
        (2024, 15, 1),
        (2025, 1250, 2),
    ]
    assert sorted_rows(inputs.run(pages.stream_last_good_pages)) == [
        (URL, 1, at(5), sha256(newer_page.encode()).hexdigest())
    ]
    assert sorted_rows(
        pages.rejected_pages(inputs.store).read(), "response_id", "reason"
    ) == [
        (3, "bad_number"),
        (4, "missing_section"),
    ]


def test_facts_are_sorted_once_and_partitions_scale_with_row_count(inputs, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1500)
    responses = [(n, consolidated(f"S{n}"), 200, page(), at()) for n in range(200)]
    inputs.put(stock_base=[security(n) for n in range(200)], responses=responses)
    with recorded_scans("Exchange", "Sort") as plan_nodes:
        facts_df = inputs.run(pages.stream_fundamentals)
    assert [node.name for node in plan_nodes if "metric" in node.columns] == ["Sort"]
    assert [node.name for node in collect_plan_nodes(facts_df, "Exchange", "Sort")] == [
        "Sort",
        "Exchange",
    ]
    assert facts_df.rdd.getNumPartitions() > 30
    assert facts_df.count() == 200 * 30


def test_page_with_many_versions_is_split_across_partitions(inputs, monkeypatch):
    monkeypatch.setattr(pages, "VERSIONS_PER_LANE", 5)
    versions = [(n, URL, 200, page(with_sales("1", str(n))), at(n)) for n in range(100)]
    inputs.put(
        stock_base=[security(1, "A")],
        responses=[*versions, (100, URL, 200, page(), at())],
    )
    sales_df = inputs.run(pages.stream_fundamentals).filter(
        "metric = 'sales' AND year > 2023"
    )
    assert sorted_rows(sales_df, "year", "value", "response_id") == [
        (2024, 99, 99),
        (2025, 1250, 100),
    ]
    files = (inputs.output_dir / "streamed_facts").rglob("*.parquet")
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert max(row_counts) < sum(row_counts) <= 20 * 20 + 10


@pytest.mark.parametrize("max_broadcast", [0, 1 << 20], ids=["salted", "broadcast"])
def test_facts_are_unique_with_nulls_duplicates_and_shared_symbols(
    inputs, monkeypatch, max_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_broadcast)
    securities = [
        security(1, "A"),
        security(1, "A"),
        security(None, "A"),
        {"stock_id": 3},
    ]
    valid = [
        (1, URL, 200, page(), at()),
        (2, URL, 200, page(with_sales("1", "2")), None),
    ]
    invalid = [
        (3, None, 200, page(), at()),
        (4, URL, 200, None, at(1)),
        (5, URL, None, "", at(2)),
    ]
    inputs.put(stock_base=securities, responses=valid * 2 + invalid)
    counts_df = (
        inputs.run(pages.stream_fundamentals).groupBy("stock_id", "response_id").count()
    )
    assert sorted_rows(counts_df) == [(None, 1, 30), (1, 1, 30)]


def test_late_success_splits_failure_run(inputs):
    def make_probe(probe_id: int, ok: bool) -> tuple:
        return probe_id, "192.0.2.1", "http", at(probe_id // 2), ok

    failures = [make_probe(probe_id, False) for probe_id in (1, 2, 5, 6)]
    status_df = inputs.put(endpoint_probes=failures).run(probes.stream_endpoint_status)
    assert sorted_rows(status_df) == [("192.0.2.1", "http", False, at(3), None, 4)]
    status_df = inputs.put(endpoint_probes=[make_probe(4, True), *failures]).run(
        probes.stream_endpoint_status
    )
    assert sorted_rows(status_df) == [("192.0.2.1", "http", False, at(3), at(2), 2)]
    status_df = inputs.put(endpoint_probes=[make_probe(7, True)]).run(
        probes.stream_endpoint_status
    )
    assert sorted_rows(status_df) == [("192.0.2.1", "http", True, at(3), at(3), 0)]


def test_buffers_lines_until_header_arrives_and_keeps_earliest_record(inputs):
    header, *data_lines = listing(1, HEADER, "NEW,Earliest", "OLD,Stored")
    other_lines = listing(2, HEADER, "NEW,Later", day=2) + listing(
        3, "SYMBOL,NAME", "X,Y"
    )
    inputs.put(
        index_base=SOURCES,
        stock_base=[security(1, "OLD")],
        listing_lines=data_lines + other_lines,
    )
    assert sorted_rows(inputs.run(listings.stream_new_securities), "name") == [
        ("Later",)
    ]
    new_securities_df = inputs.put(listing_lines=[header]).run(
        listings.stream_new_securities
    )
    assert sorted_rows(
        new_securities_df, "symbol", "name", "first_seen", "last_seen"
    ) == [("NEW", "Earliest", at(), at(days=2))]
    quarantined_df = listings.quarantined_lines(inputs.store).read()
    assert sorted_rows(quarantined_df, "file_id", "line_no", "missing") == [
        (3, line_no, "date_of_listing,isin_number") for line_no in (1, 2)
    ]


def test_batch_and_streaming_jobs_read_input_added_after_import(inputs, tmp_path):
    inputs.put(
        index_base=SOURCES, stock_base=[], listing_lines=listing(1, HEADER, "FIRST,A")
    )
    inputs.run(listings.stream_new_securities)
    (tmp_path / "more.csv").write_text(f"{HEADER}\nIMPORTED,B\n")
    inputs.run(import_listing_files, files=str(tmp_path / "more.csv"), source="north")
    inputs.put(
        listing_lines=listing(2, HEADER, "LATER,C") + listing(3, "<html>Denied</html>")
    )
    for job in (listings.stream_new_securities, read_listings):
        assert sorted_rows(inputs.run(job), "symbol") == [
            ("FIRST",),
            ("IMPORTED",),
            ("LATER",),
        ]
        assert inputs.written("refused_listing_files", "file_id", "n_lines") == [(3, 0)]


@pytest.fixture(scope="module")
def regrown(request, spark, samples, tmp_path_factory):
    """Return each stream's result after its one-row input file is overwritten with all rows."""

    def run_twice(name: str):
        data_dir = base_dir / name
        shutil.copytree(samples / "sf0.001", data_dir, copy_function=shutil.copyfile)
        for n_rows in (1, None):
            for table_name in ("responses", "listing_lines", "endpoint_probes"):
                full_table = pq.read_table(
                    samples / "sf0.001" / f"{table_name}.parquet"
                )
                pq.write_table(full_table[:n_rows], data_dir / f"{table_name}.parquet")
            result_df = jobs()[name](spark, str(data_dir), f"{data_dir}-output")
        return result_df

    base_dir = tmp_path_factory.mktemp("regrown")
    return run_concurrently(request, run_twice)


@pytest.mark.parametrize("name", STREAMS)
def test_input_file_with_added_rows_is_reprocessed_without_duplicates(
    regrown, samples, name
):
    assert_matches_sql(regrown[name].result(), name, samples / "sf0.001")
