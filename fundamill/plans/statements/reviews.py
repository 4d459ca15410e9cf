"""Reports for reviewing incoming statements before they are merged."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.functions.columns import evaluate_once, safe_divide
from fundamill.functions.statements import parse_and_validate_page, metric_name
from fundamill.functions.urls import CONSOLIDATED, STANDALONE, VARIANTS
from fundamill.operators import statements
from fundamill.operators.facts import FACT_KEY
from fundamill.plans.statements.checks import TABLE_KEY
from fundamill.plans.statements.merges import incoming_facts
from fundamill.plans.tables import read_facts
from fundamill.settings import AS_OF
from fundamill.sources.schemas import METRICS
from fundamill.sources.store import Store

# Metrics used to compare the size of a consolidated group with its parent company.
_SIZE_METRICS = ("sales", "net_profit", "total_assets")


def metric_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize incoming row labels by metric and flag metrics missing from the wide schema."""
    tables = Store(spark, data_dir, output_dir).read("statement_tables")
    labels = F.transform("cell_rows", lambda cells: F.get(cells, 0)).alias("labels")
    label_rows = (
        tables.select(*TABLE_KEY, labels)
        .distinct()
        .select("stock_id", "section", F.explode("labels").alias("label"))
        .withColumn("metric", evaluate_once(metric_name(F.col("label"))))
        .filter(F.col("metric") != "")
    )
    group_cols = ["section", "metric"]
    label_stats = (
        label_rows.groupBy(*group_cols, "label")
        .count()
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_labels"),
            F.min_by("label", F.struct(-F.col("count"), "label")).alias("top_label"),
        )
    )
    return (
        label_rows.groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("stock_id").alias("n_securities"),
        )
        .join(label_stats, group_cols)
        .withColumn("has_column", F.col("metric").isin(METRICS))
    )


def fact_restatements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return nonzero stored facts that a merge would restate by more than 1% or zero-fill."""
    store = Store(spark, data_dir, output_dir)
    old, new = F.col("old_value"), F.col("new_value")
    stored = read_facts(store).withColumnRenamed("value", "old_value").filter(old != 0)
    incoming = incoming_facts(store, as_of).withColumnRenamed("value", "new_value")
    # The tolerance excludes changes of exactly 1% despite floating-point rounding error.
    is_material = 100 * F.abs(new - old) - F.abs(old) > 0.001
    change_type = F.when(~F.col("is_reported"), "wiped").when(is_material, "restated")
    relative_change = safe_divide(new - old, F.abs(old)).alias("relative_change")
    return (
        incoming.hint("merge")
        .join(stored, FACT_KEY)
        .select(*FACT_KEY, change_type.alias("kind"), old, new, relative_change)
        .dropna(subset=["kind"])
    )


def consolidated_vs_standalone(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compute the share of each group's sales, profit and assets outside the parent company."""
    tables = Store(spark, data_dir, output_dir).read("statement_tables")
    validated = (
        statements.delivered_companies(tables)
        .dropna(subset=list(VARIANTS))
        .unpivot("stock_id", list(VARIANTS), "variant", "tables")
        .withColumn(
            "page", evaluate_once(parse_and_validate_page(F.col("tables"), as_of.year))
        )
    )
    consolidated = F.col(CONSOLIDATED)
    standalone = F.col(STANDALONE)
    variant_aggs = [
        F.max(F.when(F.col("variant") == variant, F.col("value"))).alias(variant)
        for variant in VARIANTS
    ]
    return (
        statements.yearly_facts(validated, ["stock_id", "variant"])
        .filter(F.col("is_reported") & F.col("metric").isin(*_SIZE_METRICS))
        .groupBy(*FACT_KEY)
        .agg(*variant_aggs)
        .dropna()
        .withColumn(
            "outside_share", safe_divide(consolidated - standalone, consolidated)
        )
    )
