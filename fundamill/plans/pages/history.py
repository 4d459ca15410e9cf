"""Track changes across the full history of fetched pages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fundamill.functions import urls
from fundamill.functions.statements import ACCEPTED
from fundamill.operators import statements
from fundamill.operators.ordered import running_total, with_previous
from fundamill.operators.responses import (
    FETCH_ORDER,
    company_pages,
    response_digests,
    with_body_results,
)
from fundamill.operators.skew import estimate_task_count
from fundamill.settings import AS_OF
from fundamill.sources.folders import materialize
from fundamill.sources.store import Store

# Maximum consecutive page versions of a URL per segment (`stretch`). Each segment runs in one task.
PAGES_PER_STRETCH = 64

_FACT_KEY = ["url", "year", "metric"]


def _with_validated_page(
    fetches: DataFrame, pages: DataFrame, as_of: datetime
) -> DataFrame:
    return with_body_results(
        fetches,
        pages,
        lambda bodies: statements.parse_and_validate_html(bodies, "body", as_of.year),
    )


def _with_previous_digest(pages: DataFrame) -> DataFrame:
    return with_previous(response_digests(pages), ["url"], FETCH_ORDER, "digest")


def _fact_segment_window() -> WindowSpec:
    # URLs share a common prefix, so sorting by their hash first is much faster.
    return Window.partitionBy("url_hash", "stretch", *_FACT_KEY).orderBy(*FETCH_ORDER)


def _changed_values(pages: DataFrame) -> DataFrame:
    """Return reported facts that are first in their segment or differ from the previous value.

    Only the validated pages are shuffled. Facts are extracted and compared within each partition.
    """
    n_tasks = estimate_task_count(
        pages.sparkSession, pages.count() * statements.FACTS_PER_PAGE
    )
    partition_cols = ["url_hash", "stretch"]
    partitioned = pages.withColumn("url_hash", F.xxhash64("url")).repartition(
        n_tasks, *partition_cols
    )
    return (
        statements.yearly_facts(partitioned, [*partition_cols, "url", *FETCH_ORDER])
        .filter("is_reported")
        .withColumn("previous", F.lag("value").over(_fact_segment_window()))
        .filter("NOT value <=> previous")
    )


def _versions_within_segment(changes: DataFrame) -> DataFrame:
    return changes.select(
        *_FACT_KEY,
        F.row_number().over(_fact_segment_window()).alias("version"),
        "value",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(_fact_segment_window()).alias("valid_to"),
    )


def _versions_across_segments(changes: DataFrame) -> DataFrame:
    """Build fact versions, merging values that are unchanged across a segment boundary."""
    values = changes.select(*_FACT_KEY, *FETCH_ORDER, "value")
    starts = with_previous(values, _FACT_KEY, FETCH_ORDER, "value").filter(
        "NOT value <=> previous"
    )
    versions = running_total(starts, _FACT_KEY, FETCH_ORDER, F.lit(1)).select(
        *_FACT_KEY,
        F.col("running").cast("int").alias("version"),
        "value",
        F.col("fetched_at").alias("valid_from"),
    )
    ends = versions.selectExpr(
        *_FACT_KEY, "version - 1 AS version", "valid_from AS valid_to"
    )
    return versions.join(ends, [*_FACT_KEY, "version"], "left")


def fact_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write `fact_history`: point-in-time values of each reported fact, for unbiased backtests.

    A version is valid until an accepted page reports a different value; a page that omits the fact
    does not close it. Each URL's history is processed in bounded segments, however often it was
    fetched. Facts are shuffled only for URLs with multiple segments, to merge those segments.
    """
    store = Store(spark, data_dir, output_dir)
    pages = company_pages(store.read("responses"))
    changed = _with_previous_digest(pages).filter(
        ~F.col("digest").eqNullSafe(F.col("previous"))
    )
    segments = running_total(
        changed.drop("previous"), ["url"], FETCH_ORDER, F.lit(1)
    ).select(
        "url",
        *FETCH_ORDER,
        "digest",
        F.ceil(F.col("running") / PAGES_PER_STRETCH).alias("stretch"),
        (F.col("total") > PAGES_PER_STRETCH).alias("is_long"),
    )
    validated = _with_validated_page(segments, pages, as_of).drop("digest")
    accepted = materialize(validated.filter(F.col("page.verdict") == ACCEPTED))
    single_segment = accepted.filter("NOT is_long")
    multi_segment = accepted.filter("is_long")
    history = _versions_within_segment(_changed_values(single_segment))
    if not multi_segment.isEmpty():
        history = history.unionByName(
            _versions_across_segments(_changed_values(multi_segment))
        )
    return store.write("fact_history", history)


def page_change_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count how often each page changed between fetches, to help tune the refresh interval.

    Pages are compared by digest to avoid shuffling response bodies.
    """
    pages = company_pages(Store(spark, data_dir, output_dir).read("responses"))
    has_changed = F.col("digest") != F.col("previous")
    return (
        _with_previous_digest(pages.dropna(subset=["body"]))
        .groupBy("url")
        .agg(
            F.count("*").alias("n_fetches"),
            F.count_distinct("digest").alias("n_versions"),
            F.count_if(has_changed).alias("n_changes"),
            F.max(F.when(has_changed, F.col("fetched_at"))).alias("last_changed_at"),
        )
    )


def extraction_failure_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Aggregate the validation results of all fetched pages by day to detect site changes."""
    pages = company_pages(Store(spark, data_dir, output_dir).read("responses"))
    day = F.col("fetched_at").cast("date").alias("fetch_date")
    day_total = F.sum("n_pages").over(Window.partitionBy("fetch_date", "variant"))
    return (
        _with_validated_page(response_digests(pages), pages, as_of)
        .groupBy(day, urls.page_variant(F.col("url")).alias("variant"), "page.verdict")
        .agg(F.count("*").alias("n_pages"), F.count_distinct("url").alias("n_urls"))
        .withColumn("share", F.col("n_pages") / day_total)
    )
