"""Select one page per company from fetched HTML or delivered tables, and extract yearly facts.

A validated page is stored in the struct column `page`; see `fundamill.functions.statements`.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundamill.functions import pages
from fundamill.functions.columns import bind, evaluate_once
from fundamill.functions.statements import (
    ACCEPTED,
    DOUBTFUL,
    year_column_index,
    parse_and_validate_page,
    page_years,
)
from fundamill.functions.urls import CONSOLIDATED, STANDALONE, VARIANTS
from fundamill.operators.responses import is_ok, with_symbol_and_variant

NO_RESPONSE = "no_response"
BAD_STATUS = "bad_status"
# Approximate number of rows `yearly_facts` produces per page. Only used to size tasks.
FACTS_PER_PAGE = 300


def _collect_tables(condition: Column) -> Column:
    """Aggregate delivered rows matching `condition` into the five tables, or null if none match."""
    is_incomplete = F.col("headers").isNull() | F.col("cell_rows").isNull()
    table = F.struct(
        "headers", "cell_rows", F.when(is_incomplete, "missing_table").alias("error")
    )
    placeholder = F.expr(
        "named_struct('headers', null, 'cell_rows', null, 'error', 'missing_section')"
    )
    section_tables = [
        F.first(
            F.when(condition & (F.col("section") == section), table), ignorenulls=True
        )
        for section in pages.SECTIONS
    ]
    return F.when(
        F.bool_or(condition),
        F.array(*[F.coalesce(expr, placeholder) for expr in section_tables]),
    )


def delivered_pages(statement_tables_df: DataFrame) -> DataFrame:
    """Return one row per (stock_id, variant) with its five `tables`, dropping duplicate rows."""
    return statement_tables_df.groupBy("stock_id", "variant").agg(
        _collect_tables(F.lit(True)).alias("tables")
    )


def delivered_companies(statement_tables_df: DataFrame) -> DataFrame:
    """Return one row per `stock_id` with its `consolidated` and `standalone` tables (nullable)."""
    return statement_tables_df.groupBy("stock_id").agg(
        *[
            _collect_tables(F.col("variant") == variant).alias(variant)
            for variant in VARIANTS
        ]
    )


@cache
def _validated_page_expr(this_year: int) -> Column:
    """Build the validated page expression for `_tables`. Cached: too slow to rebuild per batch."""
    return evaluate_once(parse_and_validate_page(F.col("_tables"), this_year))


def validate_both_variants(companies_df: DataFrame, this_year: int) -> DataFrame:
    """Replace both sets of tables from `delivered_companies` with their validated pages."""
    validated_page = _validated_page_expr(this_year)
    for variant in VARIANTS:
        companies_df = companies_df.withColumnRenamed(variant, "_tables").withColumn(
            variant, validated_page
        )
        companies_df = companies_df.drop("_tables")
    return companies_df


def parse_and_validate_html(df: DataFrame, html_col: str, this_year: int) -> DataFrame:
    """Replace `html_col` with its parsed and validated `page`."""
    pages.limit_arrow_batches(df.sparkSession)
    parsed_df = df.withColumn(
        "_tables", evaluate_once(pages.statement_tables(F.col(html_col)))
    )
    return parsed_df.withColumn("page", _validated_page_expr(this_year)).drop(
        html_col, "_tables"
    )


def choose_variant(
    companies_df: DataFrame, judge: Callable[[Column], Column]
) -> DataFrame:
    """Choose between each row's `consolidated` and `standalone` column.

    Falls back to the standalone statements only if the consolidated verdict is `DOUBTFUL`. They are
    then used in full, and are not parsed otherwise. Adds `variant`, that column's value as
    `chosen`, its validated `page`, and the `outcome`.
    """
    page = evaluate_once(judge(F.col("chosen")))
    use_fallback = F.col("_first.verdict").eqNullSafe(DOUBTFUL)

    def apply_fallback(primary: Column, fallback: Column) -> Column:
        return F.when(use_fallback, fallback).otherwise(primary)

    return (
        companies_df.withColumn("chosen", F.col(CONSOLIDATED))
        .withColumn("_first", page)
        .withColumn("chosen", F.when(use_fallback, F.col(STANDALONE)))
        .withColumn("_second", page)
        .select(
            *companies_df.columns,
            apply_fallback(F.lit(CONSOLIDATED), F.lit(STANDALONE)).alias("variant"),
            apply_fallback(F.col(CONSOLIDATED), F.col(STANDALONE)).alias("chosen"),
            apply_fallback(F.col("_first"), F.col("_second")).alias("page"),
        )
        .withColumn("outcome", F.coalesce("page.verdict", F.lit(NO_RESPONSE)))
    )


def choose_delivered_variant(
    statement_tables_df: DataFrame, this_year: int
) -> DataFrame:
    """Return the `variant`, `outcome` and validated `page` per company in the delivered tables."""
    companies_df = delivered_companies(statement_tables_df)
    chosen_df = choose_variant(
        companies_df, lambda tables: parse_and_validate_page(tables, this_year)
    )
    return chosen_df.select("stock_id", "variant", "outcome", "page")


def with_latest_responses(
    securities_df: DataFrame, latest_df: DataFrame, verdicts_df: DataFrame
) -> DataFrame:
    """Add each security's latest `consolidated` and `standalone` response entries.

    An entry has a `result` if it is known without parsing the page, either from the response status
    or from an earlier verdict in `verdicts_df` (response_id, verdict).
    """
    entries_df = with_symbol_and_variant(latest_df).join(
        verdicts_df, "response_id", "left"
    )
    result = F.when(is_ok(), F.col("verdict")).otherwise(BAD_STATUS).alias("result")
    entry = F.struct("response_id", "fetched_at", "file_id", result)
    return securities_df.join(_pivot_by_variant(entries_df, entry), "symbol", "left")


def _pivot_by_variant(
    responses_df: DataFrame, value: Column, suffix: str = ""
) -> DataFrame:
    """Pivot to one row per symbol with the `value` of each variant, dropping duplicates."""
    variant_exprs = {
        name + suffix: F.when(F.col("variant") == name, value) for name in VARIANTS
    }
    return responses_df.groupBy("symbol").agg(
        *[
            F.first(expr, ignorenulls=True).alias(name)
            for name, expr in variant_exprs.items()
        ]
    )


def _is_undecided(entry: Column) -> Column:
    return entry.isNotNull() & entry["result"].isNull()


def undecided_responses(candidates_df: DataFrame) -> DataFrame:
    """Return the entries from `with_latest_responses` whose pages may need parsing."""
    primary = F.col(CONSOLIDATED)
    fallback = F.col(STANDALONE)
    may_fall_back = _is_undecided(primary) | (primary["result"] == DOUBTFUL)
    entries = F.array(primary, F.when(may_fall_back, fallback))
    return candidates_df.select(F.inline(F.filter(entries, _is_undecided)))


def choose_fetched_variant(
    candidates_df: DataFrame, responses_df: DataFrame, this_year: int
) -> DataFrame:
    """Choose the variant for each row from `with_latest_responses`.

    `responses_df` holds the full records of the `undecided_responses`. Returns `variant`, `outcome`
    and the chosen `response_id`, plus its `html` and `page` if it was read. `newly_rejected` lists
    the (response_id, verdict) of the parsed pages that failed validation.
    """
    pages.limit_arrow_batches(candidates_df.sparkSession)
    bodies_df = _pivot_by_variant(
        with_symbol_and_variant(responses_df), F.struct("body"), "_read"
    )
    # Force a sort-merge join: pages compress so well that Spark would broadcast even a large set.
    companies_df = candidates_df.join(
        bodies_df.hint("merge"), "symbol", "left"
    ).withColumns(
        {
            name: F.col(name).withField("read", F.col(f"{name}_read"))
            for name in VARIANTS
        }
    )

    def validate_entry(entry: Column) -> Column:
        def apply_known_verdict(page: Column) -> Column:
            return page.withField(
                "verdict", F.coalesce(entry["result"], page["verdict"])
            )

        tables = pages.statement_tables(entry["read"]["body"])
        return bind(parse_and_validate_page(tables, this_year), apply_known_verdict)

    def build_rejection(entry: Column, verdict: Column) -> Column:
        rejection = F.struct(
            entry["response_id"].alias("response_id"), verdict.alias("verdict")
        )
        return F.when(entry["read"].isNotNull() & (verdict != ACCEPTED), rejection)

    primary_verdict = F.when(F.col("variant") == STANDALONE, DOUBTFUL)
    rejections = build_rejection(F.col(CONSOLIDATED), primary_verdict), build_rejection(
        F.col("chosen"), F.col("outcome")
    )
    return choose_variant(companies_df, validate_entry).select(
        *[name for name in candidates_df.columns if name not in VARIANTS],
        "variant",
        F.when(F.col("chosen").isNull(), NO_RESPONSE)
        .otherwise(F.col("outcome"))
        .alias("outcome"),
        "chosen.response_id",
        F.col("chosen.read.body").alias("html"),
        "page",
        F.array_compact(F.array(*rejections)).alias("newly_rejected"),
    )


def yearly_facts(
    validated_df: DataFrame, id_cols: Sequence[str] = ("stock_id",)
) -> DataFrame:
    """Explode each accepted `page` into rows of `id_cols`, year, metric, value and is_reported.

    Each metric gets a row for every year found in any section of the page. If the cell is blank or
    the section lacks that year, `value` is 0 and `is_reported` is false.
    """
    sections = F.col("sections")
    amount = F.get("amounts", F.col("column"))
    return (
        validated_df.filter(F.col("page.verdict") == ACCEPTED)
        .select(*id_cols, "page.sections")
        .select(*id_cols, sections, evaluate_once(page_years(sections)).alias("years"))
        .select(*id_cols, "years", F.inline(sections))
        .select(*id_cols, "periods", "rows", F.explode("years").alias("year"))
        .withColumn("column", year_column_index(F.col("periods"), F.col("year")))
        .select(*id_cols, "year", "column", F.inline("rows"))
        .select(
            *id_cols,
            "year",
            "metric",
            F.coalesce(amount, F.lit(0.0)).alias("value"),
            amount.isNotNull().alias("is_reported"),
        )
    )
