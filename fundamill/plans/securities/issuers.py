"""Deduplication of security-level facts into one financial history per issuer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.functions.columns import null_if_zero
from fundamill.operators.skew import estimate_task_count
from fundamill.plans.securities.identity import with_issuers
from fundamill.plans.tables import read_facts
from fundamill.sources.store import Store


def publish_issuer_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate facts across cross-listings and former symbols to avoid double counting.

    Selects one value per issuer, year and metric, preferring non-zero values (0 may mean missing),
    then the security with the latest archived page, then the lowest id. Values are never summed.
    `is_disputed` flags conflicting non-zero values. A deleted security is its own issuer. Writes
    `security_issuers` and `issuer_facts` without modifying the input tables.
    """
    store = Store(spark, data_dir, output_dir)
    stored_facts = read_facts(store)
    issuer_id = F.coalesce("issuer_id", "stock_id").alias("issuer_id")
    security_issuers = with_issuers(store.read("stock_base"))
    security_issuers = security_issuers.join(
        stored_facts.select("stock_id").distinct(), "stock_id", "full"
    )
    security_issuers = store.write(
        "security_issuers", security_issuers.select("stock_id", issuer_id)
    )
    with_dates = security_issuers.join(
        store.read("page_archive").drop("html"), "stock_id", "left"
    )

    value = F.col("value")
    page_date = F.col("modifiedon")
    preferred = F.min(
        F.struct(
            value == 0, page_date.isNull(), -F.unix_date(page_date), "stock_id", "value"
        )
    )
    fact_key = ["issuer_id", "year", "metric"]
    # Use a shuffle hash join so the facts aren't sorted until partitions are sized by row count.
    deduplicated = (
        stored_facts.join(with_dates.hint("shuffle_hash"), "stock_id")
        .repartition(estimate_task_count(spark, stored_facts.count()), *fact_key)
        .groupBy(*fact_key)
        .agg(
            preferred["value"].alias("value"),
            preferred["stock_id"].alias("stock_id"),
            F.count("*").alias("n_candidates"),
            (~F.min(null_if_zero(value)).eqNullSafe(F.max(null_if_zero(value)))).alias(
                "is_disputed"
            ),
        )
    )
    return store.write("issuer_facts", deduplicated)
