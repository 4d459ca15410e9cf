"""Select the latest response for each URL and extract its content."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.functions import pages
from fundamill.operators import responses, securities
from fundamill.operators.keyed import KeySet
from fundamill.sources.fetch_log import FetchLog
from fundamill.sources.folders import materialize
from fundamill.sources.store import Store


def latest_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the fetch log to the latest response per URL; a later failure supersedes a success.

    Writes the responses with their bodies to `latest_responses`. The failed ones, which need
    refetching, are also written to `failed_responses`.
    """
    store = Store(spark, data_dir, output_dir)
    log = store.read("responses")
    summaries = log.groupBy("url").agg(
        F.max_by("response_id", F.struct(*responses.FETCH_ORDER)).alias("response_id"),
        F.count_distinct("response_id").alias("n_responses"),
    )
    latest_ids = materialize(summaries.drop("url"))
    bodies = (
        KeySet.of(latest_ids.select("response_id"))
        .among(log)
        .dropDuplicates(["response_id"])
    )
    latest = bodies.join(latest_ids.hint("merge"), "response_id")
    latest = store.write("latest_responses", latest)
    store.write("failed_responses", latest.filter(~responses.is_ok()))
    return latest.select(
        "url",
        "response_id",
        "status",
        "fetched_at",
        F.length("body").cast("bigint").alias("body_chars"),
        responses.is_ok().alias("is_ok"),
        "n_responses",
    )


def fetch_log_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count, per fetch date, the responses that are still the latest for their URL.

    Dates with none can move to cold storage, as the daily jobs never read their bodies. Updates
    `newest_responses` as a side effect, and does not read any response bodies.
    """
    log = FetchLog(Store(spark, data_dir, output_dir))
    day = F.col("fetched_at").cast("date").alias("fetch_day")
    totals = log.entries.groupBy(day).agg(
        F.count_distinct("response_id").alias("n_responses")
    )
    latest_counts = log.newest.groupBy(day).agg(
        F.count("*").alias("n_newest"),
        F.count_if(responses.is_ok()).alias("n_newest_ok"),
    )
    return totals.join(latest_counts, "fetch_day", "left").fillna(0)


def extract_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract name, links, description, sector and industry from each company's latest page."""
    log = Store(spark, data_dir, output_dir).read("responses")
    return securities.profiles(
        responses.get_latest_pages(responses.company_responses(log))
    )


def extract_statement_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the five annual statements as raw cell text from each company's latest page.

    Writes them as arrays to `extracted_tables`. The returned DataFrame is formatted for display,
    with cells joined by `|` and rows by newlines.
    """
    store = Store(spark, data_dir, output_dir)
    pages.limit_arrow_batches(spark)
    latest = responses.get_latest_pages(
        responses.company_responses(store.read("responses"))
    )
    exploded = F.posexplode(pages.statement_tables(F.col("body"))).alias(
        "index", "table"
    )
    section = F.lit(list(pages.SECTIONS))[F.col("index")].alias("section")
    tables = (
        latest.filter(responses.is_ok())
        .select("url", exploded)
        .select("url", section, "table.*")
    )
    lines = F.transform("cell_rows", lambda cells: F.array_join(cells, "|"))
    return store.write("extracted_tables", tables).withColumns(
        {
            "headers": F.array_join("headers", "|"),
            "cell_rows": F.array_join(lines, "\n"),
        }
    )
