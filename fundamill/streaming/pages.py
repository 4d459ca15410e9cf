"""Incrementally update pages and facts from responses that may arrive out of order."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.functions.statements import ACCEPTED
from fundamill.operators import responses, statements
from fundamill.operators.keyed import bloom_semi_join
from fundamill.operators.responses import FETCH_ORDER
from fundamill.operators.skew import (
    Lookup,
    salted_join,
    repartition_by_keys,
    estimate_task_count,
    with_hot_key_salt,
)
from fundamill.settings import AS_OF
from fundamill.sources.folders import materialized
from fundamill.sources.store import Store
from fundamill.streaming.feeds import run_available_now, read_stream
from fundamill.streaming.sinks import UpsertTable

# Approximate maximum number of versions of one page whose facts a single task deduplicates.
VERSIONS_PER_LANE = 500

_PAGE_KEY = ("stock_id", "variant")
_FACT_KEY = (*_PAGE_KEY, "year", "metric")


def stream_last_good_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each URL's latest successfully fetched, non-empty page in `last_good_pages`.

    Failed fetches and late-arriving older pages never replace a stored page. Returns page digests.
    """
    store = Store(spark, data_dir, output_dir)
    schema = "url STRING, response_id BIGINT, fetched_at TIMESTAMP_NTZ, body STRING"
    pages = UpsertTable(store, "last_good_pages", schema, responses.newest)
    valid_pages = responses.company_pages(read_stream(store, "responses")).filter(
        F.col("body") != ""
    )
    run_available_now(store, pages.name, valid_pages, pages.merge_in)
    return pages.compacted().withColumn("body_sha256", F.sha2("body", 256)).drop("body")


def rejected_pages(store: Store) -> UpsertTable:
    """Return the table of streamed pages that failed validation, with the rejection reason."""
    schema = "response_id BIGINT, url STRING, reason STRING"
    return UpsertTable(store, "rejected_pages", schema, lambda df: df.distinct())


def _partition_facts_by_salt(parsed: DataFrame, securities: Lookup) -> DataFrame:
    """Extract facts partitioned by page key and salt (`lane`), scaling tasks to the fact count."""
    n_pages = securities.join(parsed, ["response_id"]).count()
    n_tasks = estimate_task_count(
        parsed.sparkSession, n_pages * statements.FACTS_PER_PAGE
    )
    salted = with_hot_key_salt(parsed, "url", "response_id", VERSIONS_PER_LANE)
    partitioned = repartition_by_keys(
        securities.join(salted, ["response_id"]), *_PAGE_KEY, "lane", n_tasks=n_tasks
    )
    return statements.yearly_facts(
        partitioned, [*_PAGE_KEY, "lane", *FETCH_ORDER]
    ).drop("is_reported")


def stream_fundamentals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Maintain `streamed_facts` for both variants of every security, due for a refresh or not.

    Each fact comes from the latest accepted page that contains it. Pages that fail validation go to
    `rejected_pages` and leave existing facts unchanged. Each batch parses a page version once and
    shuffles whole pages, so their facts are extracted, deduplicated and written in the same task.
    Pages with very many versions are salted across tasks, and the results are merged on read.
    """
    store = Store(spark, data_dir, output_dir)
    facts = UpsertTable(
        store,
        "streamed_facts",
        "stock_id BIGINT, variant STRING, year INT, metric STRING, value DOUBLE, "
        "response_id BIGINT, fetched_at TIMESTAMP_NTZ",
        partial(responses.newest, keys=_FACT_KEY),
        merge_by=(*_PAGE_KEY, "year"),
    )
    rejects = rejected_pages(store)
    securities = Lookup(store.read("stock_base").select("stock_id", "symbol"), "symbol")

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        # Among fetches with the same URL and body, only the latest can contribute facts.
        versions = statements.parse_and_validate_html(
            responses.latest_per_url_and_body(pages), "body", as_of.year
        )
        with materialized(versions) as parsed:
            facts.merge_in(
                _partition_facts_by_salt(parsed, securities),
                batch_id,
                keys=[*_FACT_KEY, "lane"],
            )
            reasons = parsed.select(
                "url", "digest", F.col("page.verdict").alias("reason")
            )
            failed = reasons.filter(F.col("reason") != ACCEPTED)
            candidates = responses.response_digests(
                bloom_semi_join(pages, failed.select("url"))
            )
            with materialized(candidates) as fetches:
                rejected = salted_join(
                    fetches, failed, ["url", "digest"], ["response_id"]
                )
                rejects.upsert(rejected, batch_id)

    page_stream = responses.with_symbol_and_variant(
        responses.company_pages(read_stream(store, "responses"))
    )
    run_available_now(store, facts.name, page_stream, process_batch)
    rejects.compacted()
    return facts.compacted().drop("fetched_at")
