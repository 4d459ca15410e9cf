"""Recover valid facts from pages that failed page-level validation."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.functions import statements as parse
from fundamill.functions.columns import bind, evaluate_once
from fundamill.functions.pages import lenient_statement_tables
from fundamill.plans.refresh.decisions import judge_newest_pages
from fundamill.settings import AS_OF
from fundamill.sources.store import Store

# Rejection reasons for fetched but malformed pages. Doubtful pages are intact, just stale.
PARSE_ERRORS = (
    "missing_section",
    "missing_tab",
    "missing_table",
    "bad_number",
    "short_row",
    "duplicate_metric",
)


def _infer_missing_headers(sections: Column) -> Column:
    """Infer a headerless table's periods from same-width tables on the page, if they all agree."""

    def infer_header(section: Column) -> Column:
        width = F.array_max(
            F.transform(section["rows"]["amounts"], lambda row: F.size(row))
        )
        candidates = F.array_distinct(
            F.filter(sections["periods"], lambda periods: F.size(periods) == width)
        )
        is_headerless = F.size(section["periods"]) == 0
        inferred_periods = F.when(
            is_headerless & (F.size(candidates) == 1), F.get(candidates, 0)
        )
        return F.struct(
            F.coalesce(inferred_periods, section["periods"]).alias("periods"),
            section["rows"].alias("rows"),
            is_headerless.alias("year_inferred"),
        )

    return F.transform(sections, infer_header)


def recover_facts(pages: DataFrame) -> DataFrame:
    """Extract valid facts from each row's `html`, passing the other columns through.

    A fact is valid if it is an explicit number with a known year. Excludes short rows, whose cells
    may be misaligned; trailing text that may be incomplete on a truncated page; and duplicate
    metrics with conflicting values. Missing values are not imputed.
    """
    passthrough_cols = [name for name in pages.columns if name != "html"]
    html = F.col("html")
    trimmed_html = F.left(
        html, F.length(html) - F.length(F.substring_index(html, ">", -1))
    )
    parsed = F.transform(lenient_statement_tables(trimmed_html), parse.parse_table)
    section, value = F.col("section"), F.col("value")
    column_index = parse.year_column_index(section["periods"], F.col("year"))
    return (
        pages.select(
            *passthrough_cols,
            F.explode(bind(parsed, _infer_missing_headers)).alias("section")
        )
        .select("*", F.inline(section["rows"]))
        .filter(F.size("amounts") >= parse.required_cell_count(section))
        .withColumn("year", F.explode(F.array_distinct(section["periods"]["year"])))
        .withColumn("value", evaluate_once(F.get("amounts", column_index)))
        .filter(~parse.is_bad(value))
        .groupBy(*passthrough_cols, "year", "metric")
        .agg(
            F.when(F.min(value) == F.max(value), F.min(value)).alias("value"),
            F.bool_and(section["year_inferred"]).alias("year_inferred"),
        )
        .dropna(subset=["value"])
    )


def recover_broken_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Recover facts for securities whose selected page is truncated or malformed.

    Writes them to `recovered_facts` with the source page and its rejection `reason`. They are for
    review only and are not merged into the stored facts.
    """
    store = Store(spark, data_dir, output_dir)
    securities = store.read("stock_base").select("stock_id", "symbol")
    decisions = judge_newest_pages(store, securities, as_of.year)
    malformed_pages = decisions.filter(F.col("outcome").isin(*PARSE_ERRORS)).select(
        "stock_id", "variant", "response_id", F.col("outcome").alias("reason"), "html"
    )
    return store.write("recovered_facts", recover_facts(malformed_pages))
