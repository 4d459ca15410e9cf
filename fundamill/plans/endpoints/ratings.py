"""Quality metrics for endpoint sources and individual endpoints."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundamill.functions.clock import week_start
from fundamill.functions.columns import safe_divide
from fundamill.operators import endpoints
from fundamill.operators.ordered import exact_median, running_total
from fundamill.plans.endpoints.lists import read_endpoint_mentions
from fundamill.sources.store import Store

# A probe is attributed to a download only if it runs within this interval after it.
PROBE_WINDOW = timedelta(hours=1)

# 2**14 registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def endpoint_source_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the hosts shared by each pair of sources to identify redundant sources.

    Hosts are pre-aggregated by their set of sources, and pairs are generated only from those sets.
    """
    source_set_counts = (
        read_endpoint_mentions(Store(spark, data_dir, output_dir))
        .groupBy("host")
        .agg(F.sort_array(F.collect_set("source_id")).alias("publishers"))
        .groupBy("publishers")
        .count()
    )
    source_a = F.col("source_id_a")
    source_b = F.col("source_id_b")
    n_shared = F.col("n_shared")
    # Pairing a source with itself gives its total host count.
    n_hosts = F.max(F.when(source_a == source_b, n_shared))
    return (
        source_set_counts.withColumn("source_id_a", F.explode("publishers"))
        .withColumn("source_id_b", F.explode("publishers"))
        .filter(source_a <= source_b)
        .groupBy(source_a, source_b)
        .agg(F.sum("count").alias("n_shared"))
        .select(
            source_a,
            source_b,
            n_hosts.over(Window.partitionBy(source_a)).alias("n_hosts_a"),
            n_hosts.over(Window.partitionBy(source_b)).alias("n_hosts_b"),
            n_shared,
        )
        .filter(source_a < source_b)
        .withColumn(
            "jaccard", n_shared / (F.col("n_hosts_a") + F.col("n_hosts_b") - n_shared)
        )
    )


def endpoint_source_yield(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each source's share of endpoints that passed their first probe after a download."""
    store = Store(spark, data_dir, output_dir)
    mentions = (
        read_endpoint_mentions(store)
        .select("source_id", "list_id", "fetched_at", "endpoint")
        .distinct()
    )
    counts = (
        endpoints.with_next_probe(mentions, store.read("endpoint_probes"), PROBE_WINDOW)
        .groupBy("source_id")
        .agg(
            F.count("*").alias("n_offers"),
            F.count("ok").alias("n_probed"),
            F.count_if("ok").alias("n_working"),
        )
    )
    return (
        store.read("endpoint_sources")
        .select("source_id")
        .join(counts, "source_id", "left")
        .fillna(0)
        .withColumn("working_share", safe_divide(F.col("n_working"), F.col("n_probed")))
    )


def endpoint_reliability(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise probes by endpoint and protocol: success rate, latency and stability."""
    key = ["endpoint", "protocol"]
    probes = (
        Store(spark, data_dir, output_dir)
        .read("endpoint_probes")
        .drop("failure")
        .distinct()
    )
    # Gaps and islands: consecutive failures share the same running count of successes.
    cumulative = running_total(
        probes, key, endpoints.PROBE_ORDER, F.col("ok").cast("int")
    )
    runs = cumulative.groupBy(*key, "running", "total").agg(
        F.count_if(~F.col("ok")).alias("length")
    )
    run_length = F.col("length")
    prior_successes = F.col("running")
    n_successes = F.col("total")
    n_probes = F.sum(run_length) + F.max(n_successes)
    n_outages = F.count_if((run_length > 0) & (prior_successes > 0))
    n_recoveries = F.count_if((run_length > 0) & (prior_successes < n_successes))
    stats = runs.groupBy(*key).agg(
        n_probes.alias("n_probes"),
        (F.max(n_successes) / n_probes).alias("success_rate"),
        (n_outages + n_recoveries).alias("n_flips"),
        F.max(run_length).alias("longest_failure_run"),
    )
    return stats.join(
        exact_median(probes.filter("ok"), key, "time_taken"), key, "left"
    ).select(
        *key,
        "n_probes",
        "success_rate",
        F.col("median").alias("median_seconds"),
        "n_flips",
        "longest_failure_run",
    )


def approx_distinct_hosts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct hosts per source and week. Rows with a null grouping key hold the totals.

    The totals merge the weekly HyperLogLog sketches, so the downloads are scanned only once.
    """
    weekly_sketches = (
        read_endpoint_mentions(Store(spark, data_dir, output_dir))
        .groupBy("source_id", week_start(F.col("fetched_at")).alias("week_start"))
        .agg(
            F.count("*").alias("count"),
            F.hll_sketch_agg("host", _SKETCH_BITS).alias("hosts"),
        )
    )
    return weekly_sketches.cube("source_id", "week_start").agg(
        F.sum("count").alias("n_mentions"),
        F.hll_sketch_estimate(F.hll_union_agg("hosts")).alias("approx_hosts"),
    )
