"""Parse exchange listing files from raw CSV lines into typed records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundamill.functions import csv_lines
from fundamill.functions.columns import evaluate_once
from fundamill.functions.text import null_if_empty, strip
from fundamill.operators.keyed import first_per_key

# The columns that a listing file must have, and the order in which its records were published.
REQUIRED_COLUMNS = ("symbol", "name", "date_of_listing", "isin_number")
RECORD_ORDER = ("fetched_at", "file_id", "line_no")
SECURITY_KEY = ("index_id", "symbol")
# Reject reasons that apply to an entire file.
FILE_REJECT_REASONS = ("not_csv", "missing_columns")

# Files are parsed in blocks of this many lines, with the header replicated to each block.
_BLOCK_LINES = 20_000


def is_csv_source() -> Column:
    """Return whether both a source's link type and its link indicate CSV."""
    is_csv = (F.lower("linktype") == "csv") & F.lower("link").contains("csv")
    return F.coalesce(is_csv, F.lit(False))


def mark_csv_lines(lines: DataFrame, sources: DataFrame) -> DataFrame:
    """Add `is_csv` from each line's source. Sources are broadcast, as there is one per exchange."""
    csv_sources = sources.filter(is_csv_source()).select(
        "index_id", F.lit(True).alias("is_csv")
    )
    return lines.join(F.broadcast(csv_sources), "index_id", "left").fillna(
        False, ["is_csv"]
    )


def find_sources(requests: DataFrame, sources: DataFrame) -> DataFrame:
    """Left join each `request` to the first source whose name equals the uppercased request."""
    sources_by_name = first_per_key(sources, ["name"], ["index_id"])
    return requests.join(sources_by_name, F.upper("request") == F.col("name"), "left")


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's `last_line`, its required column positions and any `missing` columns.

    If a file's line 1 is not in `lines`, all required columns are missing and `n_fields` is null.
    """
    line = csv_lines.bare_line(F.col("line"))
    fields = F.when(~csv_lines.has_unclosed_quote(line), csv_lines.raw_fields(line))
    column_names = F.coalesce(F.transform(fields, csv_lines.column_name), F.array())
    is_header = F.col("line_no") == 1
    headers = lines.groupBy("file_id").agg(
        F.max("line_no").alias("last_line"),
        F.bool_or(is_header).alias("has_header"),
        F.get(F.collect_set(F.when(is_header, F.col("line"))), 0).alias("line"),
    )
    missing_cols = F.array_except(F.lit(sorted(REQUIRED_COLUMNS)), "names")
    positions = [
        (F.array_position("names", name) - 1).cast("int").alias(name)
        for name in REQUIRED_COLUMNS
    ]
    return headers.withColumn("names", evaluate_once(column_names)).select(
        "file_id",
        "last_line",
        F.when(F.col("has_header"), F.size("names")).alias("n_fields"),
        F.struct(*positions).alias("places"),
        null_if_empty(F.array_join(missing_cols, ",")).alias("missing"),
    )


def parse_lines(
    lines: DataFrame, headers: DataFrame, strict: bool = False
) -> DataFrame:
    """Parse lines from `mark_csv_lines` using each file's header from `parse_file_headers`.

    Returns the input columns, the four required columns and a reject `reason`, if any. Lines are
    deduplicated, and large files are split across tasks. Text after a closing quote is treated as
    part of the field unless `strict` is set.
    """

    def get_block_index(line_no_col: str) -> Column:
        return F.floor(F.greatest(line_no_col, F.lit(0)) / _BLOCK_LINES)

    block_headers = headers.withColumn(
        "block", F.explode(F.sequence(F.lit(0), get_block_index("last_line")))
    )
    line_struct = F.struct(*lines.drop("file_id").columns)
    joined = (
        lines.groupBy("file_id", get_block_index("line_no").alias("block"))
        .agg(F.collect_set(line_struct).alias("block_lines"))
        .join(block_headers, ["file_id", "block"], "left")
        .select(*headers.columns, F.inline("block_lines"))
    )
    line = csv_lines.bare_line(F.col("line"))
    values = {
        name: csv_lines.field_value(F.get("fields", F.col("places")[name]))
        for name in REQUIRED_COLUMNS
    }
    reject_reason = (
        F.when(~F.col("is_csv"), "not_csv")
        .when(F.col("missing").isNotNull(), "missing_columns")
        .when(F.col("line_no") <= 1, "header")
        .when(line.isNull() | (strip(line) == ""), "blank_line")
        .when(csv_lines.has_unclosed_quote(line), "unclosed_quote")
        .when(F.lit(strict) & ~csv_lines.is_well_quoted(line), "text_after_quote")
        .when(F.size("fields") > F.col("n_fields"), "too_many_fields")
        .when(values["symbol"].isNull(), "empty_symbol")
    )
    values["date_of_listing"] = csv_lines.listing_date(values["date_of_listing"])
    return joined.withColumn(
        "fields", evaluate_once(csv_lines.raw_fields(line))
    ).select(
        *lines.columns,
        *[column.alias(name) for name, column in values.items()],
        reject_reason.alias("reason"),
        F.when(F.col("is_csv"), F.col("missing")).alias("missing"),
    )


def parse_listings(
    lines: DataFrame, sources: DataFrame, strict: bool = False
) -> DataFrame:
    """Parse complete listing files with `parse_lines`."""
    return parse_lines(
        mark_csv_lines(lines, sources), parse_file_headers(lines), strict
    )


def valid_records(parsed: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return the parsed lines that are valid security records, with any `extra_cols`."""
    return parsed.filter(F.col("is_csv") & F.col("reason").isNull()).select(
        "file_id", "line_no", "index_id", "fetched_at", *REQUIRED_COLUMNS, *extra_cols
    )


def skipped_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw CSV data lines that produced no record, with the reject reason."""
    is_skipped = F.col("is_csv") & (F.col("line_no") > 1) & F.col("reason").isNotNull()
    return parsed.filter(is_skipped).drop("is_csv", *REQUIRED_COLUMNS)


def rejected_file_lines(parsed: DataFrame) -> DataFrame:
    """Return all lines of rejected files, including the header."""
    return parsed.filter(F.col("reason").isin(*FILE_REJECT_REASONS))


def file_statuses(parsed: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return each file's status, data line count and any `extra_aggs`.

    The status in `verdict` is `not_csv`, `missing_columns` or `ok`.
    """
    status = F.when(
        F.col("reason").isin(*FILE_REJECT_REASONS), F.col("reason")
    ).otherwise("ok")
    return parsed.groupBy(
        "file_id", "index_id", status.alias("verdict"), "missing"
    ).agg(
        F.count_if(F.col("line_no") > 1).alias("n_lines"),
        *[agg.alias(name) for name, agg in extra_aggs.items()],
    )
