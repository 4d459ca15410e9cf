"""Read text files, such as downloaded listings and endpoint lists, as numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.errors import UsageError
from fundamill.operators.csv_records import join_quoted_lines
from fundamill.operators.ordered import number_rows, running_total

# Optional partition columns for listing files, from Hive-style directories such as `index_id=3`.
FOLDER_COLUMNS = {
    "file_id": "BIGINT",
    "index_id": "BIGINT",
    "fetched_at": "TIMESTAMP_NTZ",
}


def _placed(text_df: DataFrame) -> DataFrame:
    """Add file metadata and the within-file sort keys `split` and `sequence` to each `line`."""
    return text_df.select(
        *[name for name in text_df.columns if name in FOLDER_COLUMNS],
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("modified_at"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("sequence"),
        F.col("value").alias("line"),
    )


def read_list_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-empty lines at `path`, with `line_no` numbered consecutively across files.

    Files are ordered by name. Both LF and CR are treated as line separators.
    """
    lines = _placed(spark.read.text(path)).filter(F.col("line") != "")
    numbered = number_rows(lines, ["file", "split", "sequence"])
    return numbered.select(F.col("position").alias("line_no"), "line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every `line` at `path` with its `file`, `modified_at` and 1-based `line_no`.

    Large files are read in splits and numbered across them, never loaded fully into memory. Lines
    are split on LF and otherwise unchanged. Any `FOLDER_COLUMNS` found by partition discovery are
    included.
    """
    path_cols = [
        name for name in spark.read.text(path).columns if name in FOLDER_COLUMNS
    ]
    schema = ", ".join(
        ["value STRING", *(f"{name} {FOLDER_COLUMNS[name]}" for name in path_cols)]
    )
    lines = _placed(spark.read.schema(schema).text(path, lineSep="\n"))
    return running_total(lines, ["file"], ["split", "sequence"], F.lit(1)).select(
        *path_cols,
        "file",
        "modified_at",
        F.col("running").cast("int").alias("line_no"),
        "line",
    )


def listing_lines(
    spark: SparkSession, path: str, index_id: int | None = None
) -> DataFrame:
    """Read listing CSV files as `listing_lines` rows. A multiline record becomes a single row.

    Partition values in the path take precedence. Otherwise the source defaults to `index_id`,
    `fetched_at` to the modification time, and `file_id` to a hash that is stable while the file
    is unchanged.
    """
    lines = read_numbered_lines(spark, path)
    if index_id is None and "index_id" not in lines.columns and not lines.isEmpty():
        raise UsageError(
            f"Name the source of {path}, or put its files in folders like index_id=3."
        )
    defaults = {
        "file_id": F.xxhash64("file", "modified_at"),
        "index_id": F.lit(index_id).cast("bigint"),
        "fetched_at": F.col("modified_at"),
    }
    missing = {
        name: value for name, value in defaults.items() if name not in lines.columns
    }
    return (
        join_quoted_lines(lines)
        .withColumns(missing)
        .select(*FOLDER_COLUMNS, "line_no", "line")
    )
