"""Parse raw financial statement cells into periods, metrics and amounts, and validate them.

Each page is small and self-contained, so parsing and validation use array expressions on a single
row and need no shuffle. The struct schemas are:

    table    (headers, cell_rows, error)      raw strings; index 0 is the label column
    section  (periods, rows, error)           periods: (kind, year); rows: (metric, amounts)
    page     (verdict, failed_section, sections)
"""

import math
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundamill.functions.columns import array_tail, bind
from fundamill.functions.pages import SECTIONS
from fundamill.functions.text import is_full_match, strip, remove_substrings

# Maps lender-specific metric names to their standard equivalents. Case-sensitive.
METRIC_ALIASES = {
    "Revenue": "Sales",
    "Financing_Profit": "Operating_Profit",
    "Financing_Margin": "OPM",
}
# Formatting characters removed from labels and numbers.
FORMATTING_CHARS = ("+", "%", ",")
# Header of the trailing twelve months (TTM) column.
TTM_HEADER = "TTM"
# Minimum number of annual columns for a statement to be considered reliable.
MIN_YEARS = 2
# New companies have little shareholding history, which should not fail the page.
DOUBTFUL_ALLOWED_SECTION = "shareholding"

# Validation results persist across runs. Bump this whenever page parsing or validation changes.
QUALITY_GATE_VERSION = 1

ACCEPTED = "accepted"
DOUBTFUL = "doubtful"

_NUMBER = r"-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE]-?[0-9]++)?"


def _parse_period_header(header: Column) -> Column:
    last_word = F.substring_index(header, " ", -1)
    year = F.when(is_full_match(last_word, "[0-9]{1,9}"), last_word.cast("int"))
    kind = (
        F.when(header.isNull() | (header == ""), "blank")
        .when(header == TTM_HEADER, "ttm")
        .when(year.isNotNull(), "year")
        .otherwise("unknown")
    )
    return F.struct(kind.alias("kind"), year.alias("year"))


def periods(headers: Column) -> Column:
    """Parse each header after the label into (kind, year); kind is year, ttm, blank or unknown.

    The TTM column is assigned the table's latest year plus one, so that year's annual report will
    later replace it.
    """

    def assign_ttm_year(parsed_periods: Column) -> Column:
        next_year = F.array_max(parsed_periods["year"]) + 1
        ttm = F.struct(F.lit("ttm").alias("kind"), next_year.alias("year"))
        return F.transform(
            parsed_periods, lambda p: F.when(p["kind"] == "ttm", ttm).otherwise(p)
        )

    return bind(
        F.transform(F.transform(array_tail(headers), strip), _parse_period_header),
        assign_ttm_year,
    )


def year_column_index(table_periods: Column, year: Column) -> Column:
    """Return the index of `year` in `table_periods`, using the rightmost column if it repeats."""
    reverse_position = F.array_position(F.reverse(table_periods["year"]), year)
    return F.when(reverse_position > 0, F.size(table_periods) - reverse_position).cast(
        "int"
    )


def metric_name(label: Column) -> Column:
    """Normalize a row label to its metric name, or to an empty string if it has none."""
    cleaned_label = strip(
        remove_substrings(F.coalesce(label, F.lit("")), *FORMATTING_CHARS)
    )
    name = remove_substrings(F.replace(cleaned_label, F.lit(" "), F.lit("_")), ".")
    aliases = F.create_map(
        *[F.lit(text) for pair in METRIC_ALIASES.items() for text in pair]
    )
    return bind(name, lambda key: F.lower(F.coalesce(aliases[key], key)))


def amounts(cells: Column) -> Column:
    """Parse cells as doubles. Blank cells become null and invalid numbers become non-finite."""

    def parse_amount(text: Column) -> Column:
        number = F.when(is_full_match(text, _NUMBER), text.cast("double"))
        return number.when(text != "", math.nan)

    return F.transform(
        F.transform(
            cells, lambda cell: strip(remove_substrings(cell, *FORMATTING_CHARS))
        ),
        parse_amount,
    )


def is_bad(amount: Column) -> Column:
    """Check whether a parsed amount is NaN or infinite. Spark orders NaN above infinity."""
    return F.abs(amount) >= math.inf


def parse_row(cells: Column) -> Column:
    """Parse a raw table row into a (metric, amounts) struct."""
    return F.struct(
        metric_name(F.get(cells, 0)).alias("metric"),
        amounts(array_tail(cells)).alias("amounts"),
    )


def parse_table(table: Column) -> Column:
    """Parse a raw table into a section struct, dropping rows without a metric."""
    rows = F.filter(
        F.transform(table["cell_rows"], parse_row), lambda row: row["metric"] != ""
    )
    return F.struct(
        F.coalesce(periods(table["headers"]), F.array()).alias("periods"),
        F.coalesce(rows, F.array()).alias("rows"),
        table["error"].alias("error"),
    )


def count_years(section: Column) -> Column:
    """Count the annual columns, including duplicate years and excluding TTM."""
    return F.size(F.filter(section["periods"], lambda period: period["kind"] == "year"))


def has_recent_year(section: Column, current_year: int) -> Column:
    """Check whether the section has an annual column for the current or previous year."""
    return F.exists(
        section["periods"],
        lambda period: (period["kind"] == "year")
        & period["year"].isin(current_year, current_year - 1),
    )


def required_cell_count(section: Column) -> Column:
    """Return the cell count needed to reach the last annual or TTM column; null if none exists."""
    return F.array_max(
        F.transform(
            section["periods"],
            lambda period, index: F.when(period["kind"].isin("year", "ttm"), index + 1),
        )
    )


def validate_section(section: Column, current_year: int) -> Column:
    """Return a section's most severe issue, or null. Errors take precedence over `doubtful`."""
    row_amounts = section["rows"]["amounts"]
    min_row_length = F.array_min(F.transform(row_amounts, lambda row: F.size(row)))
    return (
        F.when(section["error"].isNotNull(), section["error"])
        .when(F.exists(F.flatten(row_amounts), is_bad), "bad_number")
        .when(min_row_length < required_cell_count(section), "short_row")
        .when(
            (count_years(section) < MIN_YEARS)
            | ~has_recent_year(section, current_year),
            DOUBTFUL,
        )
    )


def page_metrics(sections: Column) -> Column:
    """Return the metric name of every row on a page."""
    return F.flatten(sections["rows"])["metric"]


def page_years(sections: Column) -> Column:
    """Return the distinct years across all sections of a page."""
    return F.array_distinct(F.array_compact(F.flatten(sections["periods"])["year"]))


def parse_and_validate_page(tables: Column, current_year: int) -> Column:
    """Parse a page's five tables and apply the quality gate. Return null if `tables` is null.

    The first failing section sets the verdict, so an earlier `doubtful` masks a later error.
    """

    def check_section(section: Column, name: Column) -> Column:
        return F.struct(
            validate_section(section, current_year).alias("problem"), name.alias("name")
        )

    def is_failure(result: Column) -> Column:
        is_exempt = (result["problem"] == DOUBTFUL) & (
            result["name"] == DOUBTFUL_ALLOWED_SECTION
        )
        return result["problem"].isNotNull() & ~is_exempt

    def build_page(sections: Column, failure: Column) -> Column:
        metrics = page_metrics(sections)
        duplicate_error = F.when(
            F.size(F.array_distinct(metrics)) < F.size(metrics), "duplicate_metric"
        )
        return F.struct(
            F.coalesce(failure["problem"], duplicate_error, F.lit(ACCEPTED)).alias(
                "verdict"
            ),
            failure["name"].alias("failed_section"),
            sections.alias("sections"),
        )

    def validate_page(sections: Column) -> Column:
        failures = F.filter(
            F.zip_with(sections, F.lit(list(SECTIONS)), check_section), is_failure
        )
        return F.when(
            sections.isNotNull(),
            bind(F.get(failures, 0), partial(build_page, sections)),
        )

    return bind(F.transform(tables, parse_table), validate_page)
