"""Helpers for streaming an input table until all available data is processed."""

import math
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fundamill.errors import UsageError
from fundamill.sources import folders
from fundamill.sources.schemas import SCHEMAS
from fundamill.sources.store import PART_SUFFIX, Store

# Split a backlog into at least this many micro-batches, with at most this many files per core,
# so that an interruption loses little work and batch size stays bounded.
MIN_BATCHES = 3
MAX_FILES_PER_CORE = 16

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def _prepare_stream_source(store: Store, table: str) -> tuple[str, str]:
    """Return the directory or glob to stream the input from, and its file format.

    A stream never rereads a file, so a single-file table is staged as several files whenever its
    size or modification time changes. The streaming jobs deduplicate the repeated rows.
    """
    spark = store.spark
    staging_dir = f"{store.output_dir}/landed_{table}"
    if source := store.find_input(table):
        if folders.is_folder(spark, source[0]):
            return source
        version_prefix = f"{staging_dir}/{folders.file_fingerprint(spark, source[0])}"
        if not folders.count_files(spark, f"{version_prefix}-*/_SUCCESS"):
            df = store.read_input(table)
            rows_per_file = math.ceil(df.count() / MIN_BATCHES)
            folders.write_folder(
                df,
                f"{version_prefix}-{uuid.uuid4().hex}",
                maxRecordsPerFile=rows_per_file,
            )
    return f"{staging_dir}/*", "parquet"


def read_stream(store: Store, table: str) -> DataFrame:
    """Read an input table and its imported parts as a stream, using the declared schema."""
    spark = store.spark
    if not store.has(table):
        raise UsageError(f"There is no table {table} in {store.data_dir}.")

    def read_file_stream(path: str, file_format: str) -> DataFrame:
        max_files = MAX_FILES_PER_CORE * spark.sparkContext.defaultParallelism
        n_files = min(folders.count_files(spark, path) // MIN_BATCHES, max_files) or 1
        reader = spark.readStream.options(
            maxFilesPerTrigger=n_files, maxFileAge=_MAX_FILE_AGE
        )
        return reader.load(path, file_format, SCHEMAS[table], mode="FAILFAST")

    imported = read_file_stream(f"{store.output_dir}/{table}/*{PART_SUFFIX}", "parquet")
    return read_file_stream(*_prepare_stream_source(store, table)).union(imported)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row to arrive for each `key`. Keys are never evicted from the state store."""

    # Streaming dropDuplicates does no partial aggregation before its shuffle, so all duplicates of
    # a hot key would go to a single task.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[key]
            yield batch.take(pc.index_in(pc.unique(ids), ids))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def run_available_now(
    store: Store,
    job_name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Run a stream over all files this job hasn't processed yet, then stop.

    Offsets and state are checkpointed in the output directory, so the next call resumes from there.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    checkpoint_dir = f"{store.output_dir}/progress/{job_name}"
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint_dir
    ).awaitTermination()
