"""SparkSession setup with defaults tuned for these jobs. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Pages decompress to 10x their on-disk size, and splits are sorted before partial aggregation.
    "spark.sql.files.maxPartitionBytes": "64m",
    # Parsing 1 MB of shuffled pages takes seconds, so allow small partitions to avoid idle cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A single job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With per-session class loaders, codegen compilation queries the driver on every class lookup.
    "spark.sql.artifact.isolation.enabled": "false",
    # Every AQE plan update generates an explain string for the Spark UI, even when it is disabled.
    "spark.sql.ui.explainMode": "simple",
    # The streaming queries never drop late rows, so their state outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("fundamill").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_batch_bytes(spark: SparkSession, max_bytes: int) -> None:
    """Limit Arrow batches to roughly `max_bytes`, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, max_bytes)
