"""Yearly facts in long format (stock_id, year, metric, value) and in wide format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundamill.operators.keyed import KEY_BLOCK, KeySet, broadcast_keys_if_small
from fundamill.sources.schemas import METRICS

YEAR_KEY = ["stock_id", "year"]
FACT_KEY = [*YEAR_KEY, "metric"]


def to_long(financials: DataFrame) -> DataFrame:
    """Unpivot the wide table to one fact per non-null metric value."""
    return financials.unpivot(YEAR_KEY, METRICS, "metric", "value").filter(
        "value IS NOT NULL"
    )


def to_wide(facts: DataFrame) -> DataFrame:
    """Pivot to one row per company and year; `n_other_metrics` counts facts not in `METRICS`.

    Missing metrics are null, not 0.
    """
    metric = F.col("metric")
    return facts.groupBy(*YEAR_KEY).agg(
        *[
            F.max(F.when(metric == name, F.col("value"))).alias(name)
            for name in METRICS
        ],
        F.count_if(~metric.isin(METRICS)).cast("int").alias("n_other_metrics"),
    )


def clustered(rows: DataFrame) -> DataFrame:
    """Cluster long or wide rows by `stock_id`, so each output file holds one range of ids.

    Reads filtered by a `KeySet` can then skip files that contain none of its securities.
    """
    return rows.repartitionByRange("stock_id").sortWithinPartitions("stock_id")


def merge_facts(
    existing: DataFrame, incoming: DataFrame, stock_ids: KeySet
) -> DataFrame:
    """Upsert facts, overwriting only the incoming years and metrics and deleting nothing.

    `change` labels each fact as inserted, updated, unchanged or kept. A single shuffle merges both
    sides and leaves the result `clustered`. Partition boundaries come from `stock_ids`, the
    securities that the facts belong to, so each side is evaluated only once.
    """
    value = F.col("value")
    old = F.col("old")
    new = F.col("new")
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    old_facts = existing.select(*FACT_KEY, value.alias("old"), F.lit(None).alias("new"))
    return (
        stock_ids.in_blocks(
            old_facts.union(incoming.select(*FACT_KEY, F.lit(None), value))
        )
        .groupBy(KEY_BLOCK, *FACT_KEY)
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .select(
            *FACT_KEY, F.coalesce(new, old).alias("value"), change_type.alias("change")
        )
        .sortWithinPartitions("stock_id")
    )


def upsert_into_wide(wide: DataFrame, facts: DataFrame) -> DataFrame:
    """Upsert facts into the wide table, adding rows for new years and deleting none.

    If the affected stock ids are few enough to broadcast, unaffected rows are not shuffled.
    """
    affected_ids = broadcast_keys_if_small(facts.select("stock_id").distinct())
    updates = to_wide(facts).select(*YEAR_KEY, F.struct(*METRICS).alias("newer"))
    merged = (
        wide.join(affected_ids, "stock_id", "left_semi")
        .join(updates, YEAR_KEY, "full")
        .select(
            *YEAR_KEY,
            *[F.coalesce(f"newer.{name}", name).alias(name) for name in METRICS],
        )
    )
    return wide.join(affected_ids, "stock_id", "left_anti").unionByName(merged)
