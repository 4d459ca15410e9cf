"""Streaming jobs that monitor the fetcher's response log.

Rows can arrive days late or more than once, and late rows must not be dropped, so there is no
watermark. Spark's state store retains every response id; use RocksDB on a cluster.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from fundamill.functions import urls
from fundamill.functions.clock import (
    seconds_between,
    time_bucket_start,
    time_bucket_index,
)
from fundamill.functions.text import is_full_match
from fundamill.operators import responses
from fundamill.operators.keyed import last_per_key
from fundamill.operators.ordered import running_total, with_previous
from fundamill.sources.store import Store
from fundamill.streaming.feeds import run_available_now, deduplicate_stream, read_stream
from fundamill.streaming.sinks import UpsertTable

# Maximum gap between attempts in a retry session, and between a page fetch and its fallback.
RETRY_GAP = timedelta(minutes=5)
FALLBACK_DELAY = timedelta(minutes=5)

_GRID_SIZE = 4


def _deduplicate_responses(log: DataFrame) -> DataFrame:
    """Drop the body column and deduplicate responses by id, keeping the first to arrive."""
    return deduplicate_stream(log.drop("body"), "response_id")


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly response counts by request kind in `fetch_health`, to detect throttling."""
    store = Store(spark, data_dir, output_dir)
    status = F.col("status")
    conditions = {
        "n_ok": status == 200,
        "n_throttled": status == 429,
        "n_server_errors": status.between(500, 599),
        "n_no_answer": status.isNull(),
    }
    counts_ddl = ", ".join(
        f"{name} BIGINT" for name in ("n_responses", *conditions, "n_other")
    )
    # Hourly counts only increase, so the row with the highest count is the latest.
    health = UpsertTable(
        store,
        "fetch_health",
        f"hour_start TIMESTAMP_NTZ, kind STRING, {counts_ddl}, ok_share DOUBLE",
        partial(last_per_key, keys=["hour_start", "kind"], order=["n_responses"]),
    )
    hour = time_bucket_start(F.col("fetched_at"), timedelta(hours=1))
    hourly_counts = (
        _deduplicate_responses(read_stream(store, "responses"))
        .groupBy(
            hour.alias("hour_start"), urls.request_kind(F.col("url")).alias("kind")
        )
        .agg(
            F.count("*").alias("n_responses"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )
        .withColumn("n_other", F.col("n_responses") - sum(map(F.col, conditions)))
        .withColumn("ok_share", F.col("n_ok") / F.col("n_responses"))
    )
    run_available_now(
        store, health.name, hourly_counts, health.upsert, output_mode="update"
    )
    return health.compacted()


def _aggregate_partial_sessions(pieces: GroupedData) -> DataFrame:
    """Aggregate each group of partial sessions into one row."""
    return pieces.agg(
        F.min("started_at").alias("started_at"),
        F.max(F.struct("ended_at", "last_id", "succeeded")).alias("last"),
        F.sum("n_attempts").alias("n_attempts"),
        F.sum("n_failures").alias("n_failures"),
    ).select("url", "started_at", "last.*", "n_attempts", "n_failures")


def fold_by_slot(pieces: DataFrame) -> DataFrame:
    """Aggregate partial sessions by URL and time bucket. A bucket is too short to span sessions."""
    return _aggregate_partial_sessions(
        pieces.groupBy("url", time_bucket_index(F.col("started_at"), RETRY_GAP))
    )


def merge_sessions(pieces: DataFrame) -> DataFrame:
    """Merge partial sessions from `fold_by_slot` that are within `RETRY_GAP` of each other.

    Each URL's history is range-partitioned by time, so no single task holds all of it.
    """
    keys_and_order = ["url"], ["started_at"]
    is_same_session = F.col("started_at") <= F.col("previous") + F.lit(RETRY_GAP)
    start_flag = F.when(is_same_session, 0).otherwise(1)
    sessionized = running_total(
        with_previous(pieces, *keys_and_order, "ended_at"), *keys_and_order, start_flag
    )
    return _aggregate_partial_sessions(sessionized.groupBy("url", "running"))


def stream_retry_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each URL's retry sessions, and whether they ended in success, in `retry_sessions`.

    Spark's built-in session windows either drop late rows or rewrite every session in every batch,
    and process each URL in one task. Instead, each batch adds counts per time bucket to
    `retry_slots`, which is sessionized once the stream has caught up. A late row can therefore
    merge two sessions.
    """
    store = Store(spark, data_dir, output_dir)
    slots = UpsertTable(
        store,
        "retry_slots",
        "url STRING, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, last_id BIGINT, "
        "succeeded BOOLEAN, n_attempts BIGINT, n_failures BIGINT",
        fold_by_slot,
    )
    attempts = _deduplicate_responses(read_stream(store, "responses")).select(
        "url",
        F.col("fetched_at").alias("started_at"),
        F.col("fetched_at").alias("ended_at"),
        F.col("response_id").alias("last_id"),
        responses.is_ok().alias("succeeded"),
        F.lit(1).alias("n_attempts"),
        (~responses.is_ok()).cast("int").alias("n_failures"),
    )
    run_available_now(store, slots.name, attempts, slots.merge_in)
    sessions = merge_sessions(slots.compacted()).select(
        "url", "started_at", "ended_at", "n_attempts", "n_failures", "succeeded"
    )
    return store.write("retry_sessions", sessions)


def _grid_salts(id_col: str, hashed_col: str, replicated_col: str) -> dict[str, Column]:
    """Build 2D join salts, hashing one axis and replicating the other, so pairs match only once."""
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(_GRID_SIZE - 1)))
    return {hashed_col: F.pmod(F.hash(id_col), _GRID_SIZE), replicated_col: all_salts}


def fallback_pairs(log: DataFrame) -> DataFrame:
    """Join successful consolidated fetches to standalone fetches up to `FALLBACK_DELAY` later.

    Joining on symbol and time bucket spreads a frequently fetched company across many tasks.
    Two-dimensional salting also spreads the pairs within a single burst.
    """
    fetches = responses.with_symbol_and_variant(log).filter(
        is_full_match(F.col("symbol"), "[^/]+")
    )
    time_bucket = time_bucket_index(F.col("fetched_at"), FALLBACK_DELAY)
    is_consolidated = F.col("variant") == urls.CONSOLIDATED
    consolidated = _deduplicate_responses(
        fetches.filter(is_consolidated & responses.is_ok())
    ).select(
        F.col("response_id").alias("consolidated_id"),
        "symbol",
        F.col("fetched_at").alias("first_at"),
        F.explode(F.array(time_bucket, time_bucket + 1)).alias("slot"),
    )
    standalone = _deduplicate_responses(fetches.filter(~is_consolidated)).select(
        F.col("response_id").alias("standalone_id"),
        "symbol",
        F.col("status").alias("standalone_status"),
        F.col("fetched_at").alias("second_at"),
        time_bucket.alias("slot"),
    )
    consolidated = consolidated.withColumns(
        _grid_salts("consolidated_id", "across", "down")
    )
    standalone = standalone.withColumns(_grid_salts("standalone_id", "down", "across"))
    return (
        consolidated.join(standalone, ["symbol", "slot", "across", "down"])
        .withColumn(
            "delay_seconds", seconds_between(F.col("first_at"), F.col("second_at"))
        )
        .filter(F.col("delay_seconds").between(0, FALLBACK_DELAY.total_seconds()))
        .select(
            "consolidated_id",
            "standalone_id",
            "symbol",
            "standalone_status",
            "delay_seconds",
        )
    )


def stream_fallback_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each consolidated-to-standalone fallback to `fallback_pairs` exactly once.

    The two responses may arrive in either order.
    """
    store = Store(spark, data_dir, output_dir)
    pairs = UpsertTable(
        store,
        "fallback_pairs",
        "consolidated_id BIGINT, standalone_id BIGINT, symbol STRING, standalone_status INT, "
        "delay_seconds DOUBLE",
    )
    run_available_now(
        store, pairs.name, fallback_pairs(read_stream(store, "responses")), pairs.upsert
    )
    return pairs.read()
