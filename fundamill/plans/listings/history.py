"""Detect changes between an exchange's listings that the insert-only load does not capture.

A snapshot is one source's listing for one day, deduplicated to the first record per symbol.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.operators import snapshots
from fundamill.operators.listings import SECURITY_KEY
from fundamill.plans.tables import listing_records
from fundamill.sources.store import Store


def listing_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find additions, removals and name or ISIN changes between consecutive snapshots."""
    snapshots_df = snapshots.build_snapshots(
        listing_records(Store(spark, data_dir, output_dir))
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        snapshots.diff_snapshots(snapshots_df)
        .filter(~old.eqNullSafe(new))
        .select(
            "index_id",
            "snapshot_date",
            "symbol",
            change_type.alias("change"),
            old["name"].alias("old_name"),
            new["name"].alias("new_name"),
            old["isin_number"].alias("old_isin"),
            new["isin_number"].alias("new_isin"),
        )
    )


def listing_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `listing_history`, an SCD Type 2 table for rebuilding the listing as of any past date.

    A version is valid from its first snapshot until the next snapshot that does not contain it.
    """
    store = Store(spark, data_dir, output_dir)
    snapshots_df = snapshots.build_snapshots(listing_records(store))
    return store.write("listing_history", snapshots.build_version_history(snapshots_df))


def symbol_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect symbol renames, where an ISIN moves from a removed symbol to an added one."""
    snapshots_df = snapshots.build_snapshots(
        listing_records(Store(spark, data_dir, output_dir))
    )
    return snapshots.detect_renames(snapshots.diff_snapshots(snapshots_df))


def master_listing_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the stored securities with each exchange's latest snapshot.

    `state` is not_stored, delisted, differs or same. Sources without a snapshot are excluded.
    """
    store = Store(spark, data_dir, output_dir)
    compare_cols = ("name", "date_of_listing", "isin_number")
    latest = snapshots.build_snapshots(listing_records(store)).filter(
        F.col("next_date").isNull()
    )
    exchanges = F.broadcast(latest.select("index_id").distinct())
    securities = store.read("stock_base").join(exchanges, "index_id", "left_semi")
    joined = latest.select(*SECURITY_KEY, F.struct(*compare_cols).alias("listed")).join(
        securities.select(
            *SECURITY_KEY, "stock_id", F.struct(*compare_cols).alias("stored")
        ),
        list(SECURITY_KEY),
        "full",
    )
    listed, stored = F.col("listed"), F.col("stored")
    state = (
        F.when(stored.isNull(), "not_stored")
        .when(listed.isNull(), "delisted")
        .when(listed != stored, "differs")
        .otherwise("same")
    )
    mismatches = [
        F.when(~listed[name].eqNullSafe(stored[name]), name) for name in compare_cols
    ]
    differing_cols = F.when(listed != stored, F.concat_ws(",", *mismatches))
    return joined.select(
        *SECURITY_KEY,
        "stock_id",
        state.alias("state"),
        differing_cols.alias("differing")
    )
