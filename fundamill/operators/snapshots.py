"""Listing history. A snapshot is the set of listings from one source on one calendar day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundamill.operators.keyed import first_per_key
from fundamill.operators.listings import RECORD_ORDER, SECURITY_KEY
from fundamill.sources.folders import materialize

_SNAPSHOT_KEY = ["index_id", "snapshot_date"]


def _version_key() -> Column:
    """Return the columns that define a security's version, as a struct for null-safe comparison."""
    return F.struct("name", "isin_number")


def build_snapshots(records_df: DataFrame) -> DataFrame:
    """Keep each symbol's first record per snapshot and add the source's adjacent snapshot dates."""
    dated_df = records_df.withColumn("snapshot_date", F.col("fetched_at").cast("date"))
    deduplicated_df = first_per_key(dated_df, [*_SNAPSHOT_KEY, "symbol"], RECORD_ORDER)
    snapshots_df = materialize(deduplicated_df.drop(*RECORD_ORDER))
    date_window = Window.partitionBy("index_id").orderBy("snapshot_date")
    # At most one row per exchange and day, regardless of the number of securities.
    calendar_df = (
        snapshots_df.select(*_SNAPSHOT_KEY)
        .distinct()
        .withColumn("previous_date", F.lag("snapshot_date").over(date_window))
        .withColumn("next_date", F.lead("snapshot_date").over(date_window))
    )
    return snapshots_df.join(calendar_df, _SNAPSHOT_KEY)


def diff_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Each symbol's `old` and `new` (name, isin_number) across two successive snapshots.

    A side that lacks the symbol is null. `snapshot_date` is the later day.
    """
    old_df = snapshots_df.filter(F.col("next_date").isNotNull()).select(
        *SECURITY_KEY,
        F.col("next_date").alias("snapshot_date"),
        _version_key().alias("old")
    )
    new_df = snapshots_df.filter(F.col("previous_date").isNotNull()).select(
        *SECURITY_KEY, "snapshot_date", _version_key().alias("new")
    )
    return old_df.join(new_df, [*_SNAPSHOT_KEY, "symbol"], "full")


def detect_renames(diff_df: DataFrame) -> DataFrame:
    """Detect symbol renames in the output of `diff_snapshots`.

    A rename is an ISIN whose only old symbol is removed in the snapshot that adds its only new one.
    """
    isins = F.array_distinct(
        F.array_compact(F.array("old.isin_number", "new.isin_number"))
    )
    matches_old = F.col("old.isin_number") == F.col("isin_number")
    matches_new = F.col("new.isin_number") == F.col("isin_number")
    return (
        diff_df.withColumn("isin_number", F.explode(isins))
        .groupBy(*_SNAPSHOT_KEY, "isin_number")
        .agg(
            F.max(F.when(F.col("new").isNull(), F.col("symbol"))).alias("old_symbol"),
            F.max(F.when(F.col("old").isNull(), F.col("symbol"))).alias("new_symbol"),
            ((F.count_if(matches_old) == 1) & (F.count_if(matches_new) == 1)).alias(
                "is_unique"
            ),
        )
        .filter("is_unique")
        .dropna(subset=["old_symbol", "new_symbol"])
        .drop("is_unique")
    )


def build_version_history(snapshots_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each symbol.

    A version is a run of consecutive snapshots with the same name and ISIN.
    """
    date_window = Window.partitionBy(*SECURITY_KEY).orderBy("snapshot_date")
    is_consecutive = F.lag("snapshot_date").over(date_window) == F.col("previous_date")
    is_same_version = is_consecutive & (
        F.lag(_version_key()).over(date_window) == _version_key()
    )
    return (
        snapshots_df.withColumn("starts", F.when(is_same_version, 0).otherwise(1))
        .withColumn("version", F.sum("starts").over(date_window).cast("int"))
        .groupBy(*SECURITY_KEY, "version", "name", "isin_number")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.max_by("next_date", "snapshot_date").alias("valid_to"),
        )
    )
