"""Refresh scheduling: the worklist, fetch queue and due-date calendar."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundamill.operators import worklist
from fundamill.plans.tables import read_for_source
from fundamill.settings import AS_OF
from fundamill.sources.folders import materialize
from fundamill.sources.store import Store


def find_due_securities(
    store: Store,
    as_of: datetime,
    source: str | None,
    securities: str | DataFrame = "stock_base",
) -> DataFrame:
    """Return the securities that are due for a refresh, optionally filtered by `source`."""
    source_securities = read_for_source(store, securities, source)
    return worklist.due_securities(source_securities, store.read("page_archive"), as_of)


def sector_worklist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    source: str | None = None,
) -> DataFrame:
    """Group due securities by source and sector, largest backlog first.

    Writes `worklist`, whose rows hold parallel lists of bounded length; fetchers should read that
    table. The returned overview concatenates each sector's batches, so its `stock_ids` and `urls`
    grow with the size of the sector.
    """
    store = Store(spark, data_dir, output_dir)
    batches = store.write(
        "worklist", worklist.worklist(find_due_securities(store, as_of, source))
    )
    return worklist.sector_overview(batches).orderBy("index_id", "backlog_rank")


def refresh_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    source: str | None = None,
) -> DataFrame:
    """Write `refresh_queue`: each source's due securities in worklist order, with both URLs."""
    store = Store(spark, data_dir, output_dir)
    batches = materialize(worklist.worklist(find_due_securities(store, as_of, source)))
    return store.write("refresh_queue", worklist.fetch_queue(batches))


def refresh_calendar(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Count securities per source and upcoming due date, for capacity planning.

    `backlog` is the running total, assuming nothing is refreshed. Undated pages never become due
    and are counted under a null `due_on`.
    """
    store = Store(spark, data_dir, output_dir)
    today = F.lit(as_of.date())
    # At exactly midnight, the pages that expire that day are not yet stale.
    ttl_days = (as_of.date() - worklist.last_stale_day(as_of)).days
    due_on = F.when(~F.col("has_page"), today).when(
        F.col("modifiedon").isNotNull(),
        F.greatest(F.date_add("modifiedon", ttl_days), today),
    )
    n_due = F.when(F.col("due_on").isNotNull(), F.col("n_securities"))
    return (
        worklist.with_page_dates(store.read("stock_base"), store.read("page_archive"))
        .groupBy("index_id", due_on.alias("due_on"))
        .agg(
            F.count("*").alias("n_securities"),
            F.count_if(~F.col("has_page")).alias("n_without_page"),
        )
        .withColumn(
            "backlog",
            F.sum(n_due).over(Window.partitionBy("index_id").orderBy("due_on")),
        )
    )
