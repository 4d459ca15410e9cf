"""Arrow batches sent to Python are limited to a few megabytes, regardless of pages per task."""

from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundamill.operators.endpoints import mentions
from fundamill.operators.ttm import mark_ttm
from fundamill.plans.pages.extraction import extract_statement_tables
from fundamill.plans.pages.history import extraction_failure_trend
from fundamill.plans.peers.links import peer_edges
from fundamill.plans.refresh import jobs
from fundamill.sources.store import Store
from tests.builders import consolidated, log, page, security, with_sales
from tests.helpers import sorted_rows, settings

N_PAGES = 24
PAGE_BYTES = 500_000
MOST_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def large_pages(inputs):
    """Provide synthetic pages in a single partition, with a parser that fails on oversized batches."""
    arrow_udf, stock_ids = F.arrow_udf, range(N_PAGES)

    def size_checked_udf(parse_pages, return_type):
        def parse_with_size_check(pages: pa.Array) -> pa.Array:
            if pages.nbytes > MOST_BYTES:
                raise MemoryError(f"A batch of {pages.nbytes} bytes reached Python.")
            return parse_pages(pages)

        return arrow_udf(parse_with_size_check, return_type)

    body = f"{page(with_sales('1', '2'))}<!--{'x' * PAGE_BYTES}-->"
    inputs.put(
        stock_base=[security(stock_id) for stock_id in stock_ids],
        responses=log(*[(consolidated(f"S{i}"), f"{body}{i}") for i in stock_ids]),
        page_archive=[],
        yearly_financials=[],
    )
    inputs.spark.conf.unset(BATCH_SETTING)
    with (
        settings(inputs.spark, {"spark.sql.shuffle.partitions": "1"}),
        patch.object(F, "arrow_udf", size_checked_udf),
    ):
        yield inputs


@pytest.fixture
def second_session(large_pages):
    """Provide `large_pages` with a SparkSession other than the active one."""
    large_pages.spark = large_pages.spark.newSession()
    large_pages.spark.conf.set("spark.sql.shuffle.partitions", "1")
    return large_pages


def test_resumed_refresh_parses_in_small_batches(large_pages):
    archive = large_pages.run(jobs.resume_stopped_refresh)
    assert sorted_rows(archive, "stock_id", "n_facts") == [
        (i, 20) for i in range(N_PAGES)
    ]


def test_load_counts_parse_in_small_batches(large_pages):
    counts = large_pages.run(jobs.refresh_load_counts)
    assert sorted_rows(counts, "n_accepted", "n_facts") == [(N_PAGES, 20 * N_PAGES)]


def test_load_counts_parse_in_small_batches_in_second_session(second_session):
    counts = second_session.run(jobs.refresh_load_counts)
    assert sorted_rows(counts, "n_accepted", "n_facts") == [(N_PAGES, 20 * N_PAGES)]


def test_tables_are_extracted_in_small_batches(large_pages):
    tables = large_pages.run(extract_statement_tables)
    assert sorted_rows(tables.groupBy("error").count()) == [(None, 5 * N_PAGES)]


def test_tables_are_extracted_in_small_batches_in_second_session(second_session):
    tables = second_session.run(extract_statement_tables)
    assert sorted_rows(tables.groupBy("error").count()) == [(None, 5 * N_PAGES)]


def _peer_edges(securities, responses):
    return peer_edges(securities.select("symbol"), responses)


@pytest.mark.parametrize(
    ("extract", "tables"),
    [
        (_peer_edges, ["stock_base", "responses"]),
        (mark_ttm, ["yearly_financials", "page_archive"]),
        (mentions, ["endpoint_lists", "endpoint_sources"]),
    ],
)
def test_other_extractors_set_batch_limit_on_input_session(
    second_session, extract, tables
):
    second_session.put(endpoint_lists=[], endpoint_sources=[])
    extract(*map(Store(second_session.spark, second_session.data_dir).read, tables))
    assert (
        int(second_session.spark.conf.get(BATCH_SETTING).removesuffix("b"))
        <= MOST_BYTES
    )


def test_failure_trend_parses_in_small_batches(large_pages):
    trend = large_pages.run(extraction_failure_trend)
    assert sorted_rows(trend, "verdict", "n_pages") == [("accepted", N_PAGES)]


def test_failure_trend_parses_in_small_batches_in_second_session(second_session):
    trend = second_session.run(extraction_failure_trend)
    assert sorted_rows(trend, "verdict", "n_pages") == [("accepted", N_PAGES)]
