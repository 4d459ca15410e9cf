"""Individual data quality checks, exposed as separate jobs for debugging failed validation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.functions import statements as parse
from fundamill.functions.columns import evaluate_once
from fundamill.functions.pages import SECTIONS
from fundamill.functions.urls import VARIANTS
from fundamill.operators import statements
from fundamill.plans.tables import record_rejects
from fundamill.settings import AS_OF
from fundamill.sources.folders import materialize
from fundamill.sources.store import Store

TABLE_KEY = ["stock_id", "variant", "section"]


def distinct_tables(store: Store) -> DataFrame:
    """Read `statement_tables`, deduplicated on `TABLE_KEY`."""
    return store.read("statement_tables").dropDuplicates(TABLE_KEY)


def statement_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each statement column to its year and flag the column selected for that year."""
    tables = distinct_tables(Store(spark, data_dir, output_dir))
    selected_index = parse.year_column_index(F.col("periods"), F.col("period.year"))
    return (
        tables.select(
            *TABLE_KEY, evaluate_once(parse.periods(F.col("headers"))).alias("periods")
        )
        .select("*", F.posexplode("periods").alias("index", "period"))
        .select(
            *TABLE_KEY,
            (F.col("index") + 1).alias("col_pos"),
            "period.*",
            selected_index.eqNullSafe(F.col("index")).alias("is_used"),
        )
    )


def statement_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse labels into metric names and cells into numbers, flagging blank and invalid cells."""
    tables = distinct_tables(Store(spark, data_dir, output_dir))
    rows = F.posexplode(F.transform("cell_rows", parse.parse_row)).alias(
        "row_index", "row"
    )
    amount = F.col("amount")
    kind = (
        F.when(amount.isNull(), "blank")
        .when(parse.is_bad(amount), "bad")
        .otherwise("number")
    )
    value = F.when(amount.isNull(), 0.0).when(~parse.is_bad(amount), amount)
    return (
        tables.select(*TABLE_KEY, rows)
        .filter(F.col("row.metric") != "")
        .select("*", F.posexplode("row.amounts").alias("index", "amount"))
        .select(
            *TABLE_KEY,
            (F.col("row_index") + 1).alias("row_pos"),
            (F.col("index") + 1).alias("col_pos"),
            "row.metric",
            kind.alias("kind"),
            value.alias("value"),
        )
    )


def section_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Check each page's five sections for errors and for insufficient or stale history."""
    pages = statements.delivered_pages(
        Store(spark, data_dir, output_dir).read("statement_tables")
    )
    parsed = F.posexplode(F.transform("tables", parse.parse_table)).alias(
        "index", "parsed"
    )
    section = F.col("parsed")
    return pages.select("stock_id", "variant", parsed).select(
        "stock_id",
        "variant",
        F.lit(list(SECTIONS))[F.col("index")].alias("section"),
        parse.count_years(section).alias("n_years"),
        parse.has_recent_year(section, as_of.year).alias("has_recent"),
        parse.validate_section(section, as_of.year).alias("problem"),
    )


def page_verdicts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return each incoming page's validation result: accepted, doubtful, or its first error."""
    pages = statements.delivered_pages(
        Store(spark, data_dir, output_dir).read("statement_tables")
    )
    page = evaluate_once(parse.parse_and_validate_page(F.col("tables"), as_of.year))
    return pages.withColumn("page", page).select(
        "stock_id", "variant", "page.verdict", "page.failed_section"
    )


def choose_statement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Select each company's consolidated statements, falling back to standalone if doubtful.

    Returns both verdicts and writes companies with no selected variant to `rejects`.
    """
    store = Store(spark, data_dir, output_dir)
    companies = statements.delivered_companies(store.read("statement_tables"))
    validated = statements.validate_both_variants(companies, as_of.year)
    verdicts = [
        F.coalesce(f"{variant}.verdict", F.lit(statements.NO_RESPONSE)).alias(
            f"{variant}_verdict"
        )
        for variant in VARIANTS
    ]
    chosen_variant = F.when(F.col("outcome") == parse.ACCEPTED, F.col("variant")).alias(
        "chosen"
    )
    choices = statements.choose_variant(validated, judge=lambda page: page)
    choices = materialize(
        choices.select("stock_id", *verdicts, "outcome", chosen_variant)
    )
    record_rejects(store, "statements", choices, success=parse.ACCEPTED)
    return choices
