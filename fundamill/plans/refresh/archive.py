"""Jobs that replay, export and audit archived pages without fetching."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.functions.statements import ACCEPTED
from fundamill.functions.text import strip
from fundamill.operators import statements, worklist
from fundamill.operators.facts import FACT_KEY
from fundamill.operators.ordered import number_rows
from fundamill.operators.skew import repartition_scan
from fundamill.plans.tables import (
    read_financials,
    record_rejects,
    read_facts,
    upsert_page_facts,
)
from fundamill.settings import AS_OF
from fundamill.sources.folders import materialize
from fundamill.sources.store import Store

# Absolute tolerance within which two values are considered equal.
_TOLERANCE = 0.001


def _validate_archive(pages: DataFrame, as_of: datetime) -> DataFrame:
    repartitioned = repartition_scan(
        pages.select("stock_id", "html"), "stock_id", "html"
    )
    return materialize(
        statements.parse_and_validate_html(repartitioned, "html", as_of.year)
    )


def replay_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild yearly facts from the pages archived in the last 30 days.

    This recovers lost fact writes and applies new parsing rules to old pages. Writes `yearly_facts`
    and `rejects`, leaves the archive unchanged, and returns all facts with a `replayed` flag.
    """
    store = Store(spark, data_dir, output_dir)
    validated = _validate_archive(
        worklist.fresh_pages(store.read("page_archive"), as_of), as_of
    )
    merged = upsert_page_facts(store, validated).whole
    record_rejects(
        store,
        "replay",
        validated.withColumn("outcome", F.col("page.verdict")),
        ACCEPTED,
    )
    return merged.select(
        *FACT_KEY, "value", (F.col("change") != "kept").alias("replayed")
    )


def export_fresh_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write pages from the last 30 days to `fresh_pages`, ordered by id, and return a manifest."""
    store = Store(spark, data_dir, output_dir)
    fresh_pages = worklist.fresh_pages(store.read("page_archive"), as_of)
    exported = store.write("fresh_pages", fresh_pages.orderBy("stock_id"))
    html_chars = F.length("html").cast("bigint").alias("html_chars")
    return number_rows(
        exported.select("stock_id", "modifiedon", html_chars), ["stock_id"]
    ).select("stock_id", F.col("position").alias("page_no"), "modifiedon", "html_chars")


def archive_fact_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Count the facts on each archived page that are missing from or differ from the fact table."""
    store = Store(spark, data_dir, output_dir)
    validated = _validate_archive(store.read("page_archive"), as_of)
    gap_counts = (
        statements.yearly_facts(validated)
        .join(read_facts(store).withColumnRenamed("value", "stored"), FACT_KEY, "left")
        .groupBy("stock_id")
        .agg(
            F.count("*").alias("n_facts"),
            F.count_if(F.col("stored").isNull()).alias("n_missing"),
            F.count_if(F.abs(F.col("stored") - F.col("value")) > _TOLERANCE).alias(
                "n_different"
            ),
        )
    )
    return (
        validated.select("stock_id", "page.verdict")
        .join(gap_counts, "stock_id", "left")
        .fillna(0)
    )


def store_integrity_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find orphaned rows, partial writes, and invalid values that no regular run will repair."""
    store = Store(spark, data_dir, output_dir)
    securities = store.read("stock_base").select(
        "stock_id", "sector", F.lit(True).alias("listed")
    )
    is_empty = F.coalesce(F.col("html") == "", F.lit(True)).alias("is_empty")
    pages = store.read("page_archive").select("stock_id", "modifiedon", is_empty)
    ids_with_facts = (
        read_financials(store)
        .select("stock_id")
        .distinct()
        .withColumn("figures", F.lit(True))
    )
    is_listed, has_page, has_facts = (
        F.col(flag).isNotNull() for flag in ("listed", "is_empty", "figures")
    )
    sector = strip(F.col("sector"))
    checks = {
        "orphan_page": has_page & ~is_listed,
        "orphan_facts": has_facts & ~is_listed,
        "page_without_facts": has_page & ~has_facts,
        "facts_without_page": has_facts & ~has_page,
        "undated_page": has_page & F.col("modifiedon").isNull(),
        "empty_page": F.col("is_empty"),
        "blank_sector": sector == "",
        "padded_sector": (sector != "") & (sector != F.col("sector")),
    }
    violations = F.array_compact(
        F.array(*[F.when(cond, name) for name, cond in checks.items()])
    )
    return (
        securities.join(pages, "stock_id", "full")
        .join(ids_with_facts, "stock_id", "full")
        .select("stock_id", F.explode(violations).alias("problem"))
    )
