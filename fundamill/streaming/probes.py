"""Track the status of every endpoint from a stream of probe results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.errors import UsageError
from fundamill.operators.endpoints import PROBE_ORDER
from fundamill.operators.skew import with_group_aggregates
from fundamill.sources.folders import materialized
from fundamill.sources.store import Store
from fundamill.streaming.failure_runs import (
    ENDPOINT_KEY,
    MAX_TRACKED_FAILURES,
    track_runs,
)
from fundamill.streaming.feeds import run_available_now, deduplicate_stream, read_stream
from fundamill.streaming.sinks import UpsertTable


def _since_last_success(probes: DataFrame) -> DataFrame:
    """Keep each endpoint's last success and later failures. Earlier probes are no longer needed."""
    order_key = F.struct(*PROBE_ORDER)
    last_ok = F.col("last_ok")
    with_last_ok = with_group_aggregates(
        probes.distinct(),
        ENDPOINT_KEY,
        ["probe_id"],
        last_ok=F.max(F.when(F.col("ok"), order_key)),
    )
    return with_last_ok.filter(last_ok.isNull() | (order_key >= last_ok)).drop(
        "last_ok"
    )


def _latest_endpoint_state(updates: DataFrame) -> DataFrame:
    """Return each endpoint's latest row, with the latest recount offset since its last success."""
    state = F.struct("batch_id", "is_working", "last_probed_at", "n_counted")
    recount = F.struct("last_ok_at", "last_ok_id", "n_recounted")
    latest = updates.groupBy(*ENDPOINT_KEY).agg(
        F.max(state).alias("a"), F.max(recount).alias("b")
    )
    return latest.select(*ENDPOINT_KEY, "a.*", "b.*")


def _with_recounts(updates: DataFrame, recent_probes: UpsertTable) -> DataFrame:
    """Add `n_recounted`, the failures missing from `n_counted` in rows flagged `needs_recount`."""
    recount_keys = updates.filter("needs_recount").select(*ENDPOINT_KEY)
    if recount_keys.isEmpty():
        return updates.withColumn("n_recounted", F.lit(0).cast("bigint"))
    failure_counts = (
        recent_probes.read(keys=recount_keys)
        .filter("NOT ok")
        .groupBy(*ENDPOINT_KEY)
        .count()
    )
    offset = F.zeroifnull(F.col("count") - F.col("n_counted"))
    return updates.join(failure_counts, ENDPOINT_KEY, "left").withColumn(
        "n_recounted", offset
    )


def stream_endpoint_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    remembered_failures: int = MAX_TRACKED_FAILURES,
) -> DataFrame:
    """Maintain each endpoint's availability and consecutive failure count in `endpoint_status`.

    Spark's state store holds a summary of each endpoint with its latest `remembered_failures`
    failures. State is sharded, so a batch's cost depends only on its probes and the shards they
    touch. Probes are also appended to `recent_probes`, which is read for an endpoint only when a
    success and failures older than the tracked ones arrive out of order.
    """
    if remembered_failures < 1:
        raise UsageError("At least one failure of each endpoint must be remembered.")
    store = Store(spark, data_dir, output_dir)
    recent_probes = UpsertTable(
        store,
        "recent_probes",
        "endpoint STRING, protocol STRING, probed_at TIMESTAMP_NTZ, probe_id BIGINT, ok BOOLEAN",
        _since_last_success,
        bucket_by=tuple(ENDPOINT_KEY),
    )
    status = UpsertTable(
        store,
        "endpoint_status",
        "endpoint STRING, protocol STRING, is_working BOOLEAN, last_probed_at TIMESTAMP_NTZ, "
        "last_ok_at TIMESTAMP_NTZ, last_ok_id BIGINT, n_counted BIGINT, n_recounted BIGINT, "
        "batch_id BIGINT",
        _latest_endpoint_state,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_probe = F.col("probe_id").isNotNull()
        with materialized(batch) as df:
            recent_probes.upsert(df.filter(is_probe), batch_id)
            status.upsert(_with_recounts(df.filter(~is_probe), recent_probes), batch_id)

    probes = read_stream(store, "endpoint_probes").select(
        *ENDPOINT_KEY, *PROBE_ORDER, "ok"
    )
    updates = track_runs(deduplicate_stream(probes, "probe_id"), remembered_failures)
    combined = updates.unionByName(probes, allowMissingColumns=True)
    run_available_now(store, status.name, combined, process_batch, output_mode="update")
    recent_probes.compacted()
    return status.compacted().select(
        *ENDPOINT_KEY,
        "is_working",
        "last_probed_at",
        "last_ok_at",
        (F.col("n_counted") + F.col("n_recounted")).alias("failures_since_ok"),
    )
