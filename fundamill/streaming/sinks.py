"""A Parquet table that a stream can upsert into."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundamill.operators.skew import (
    salted_join,
    repartition_by_keys,
    estimate_task_count,
)
from fundamill.sources import folders
from fundamill.sources.store import Store

_DELTA = "changes"
_SNAPSHOT = "whole"
_NUM_BUCKETS = 16


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: each batch writes a delta, and `merge` resolves rows sharing a key.

    No batch rewrites the table. Once the stream has caught up and there are more than
    `compact_every` parts, they are compacted into a snapshot that later reads start from. `merge`
    must therefore give the same result on its own earlier output as on the underlying rows. Without
    `merge`, the table is append-only. If a restart writes a batch twice, only one copy is read.

    With `bucket_by`, each part is partitioned by a hash bucket of those columns, and reads filtered
    by key scan only the matching buckets.

    Use `merge_by` for narrow rows, which compress so well that an input split is too large to sort.
    Rows are first repartitioned by these key columns, with one task per input file. Each merge task
    then holds about as many rows as a write task did, regardless of table size.
    """

    store: Store
    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    compact_every: int = 16
    bucket_by: tuple[str, ...] = ()
    merge_by: tuple[str, ...] = ()

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state `before` a batch, optionally filtered to `keys`."""
        paths = list(self._parts(before).values())
        df = self._unmerged(paths, keys)
        if keys is not None:
            df = salted_join(df, keys.distinct(), keys.columns, salt_from=df.columns)
        if self.merge_by:
            df = repartition_by_keys(df, *self.merge_by, n_tasks=len(df.inputFiles()))
        return self.merge(df) if self.merge else df

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch as a delta, populating the `batch_id` column if the schema has one."""
        with_batch_id = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        self._write(with_batch_id, batch_id, _DELTA)

    def merge_in(self, df: DataFrame, batch_id: int, **options: object) -> None:
        """Merge a batch that may have duplicate keys, then upsert it. `options` go to `merge`."""
        self.upsert(self.merge(df, **options), batch_id)

    def compacted(self) -> DataFrame:
        """Compact the table if needed and return it. Call only after the stream has caught up."""
        parts = self._parts(None)
        if self.merge and len(parts) > self.compact_every:
            df = self._unmerged(list(parts.values()), None)
            if self.merge_by:
                # Size by row count; one task per input file would never reduce the file count.
                n_tasks = estimate_task_count(self.store.spark, df.count())
                df = repartition_by_keys(df, *self.merge_by, n_tasks=n_tasks)
            self._write(self.merge(df), max(parts), _SNAPSHOT)
        return self.read()

    @property
    def _folder(self) -> str:
        return f"{self.store.output_dir}/{self.name}"

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), _NUM_BUCKETS).alias("bucket")

    def _write(self, df: DataFrame, batch_id: int, part_type: str) -> None:
        path = f"{self._folder}/{batch_id:012d}-{part_type}-{uuid.uuid4().hex}"
        df = df.select(*StructType.fromDDL(self.schema).names)
        if self.bucket_by:
            bucketed = df.select("*", self._bucket()).hint("rebalance", "bucket")
            folders.write_folder(bucketed, path, partitionBy="bucket")
        else:
            folders.write_folder(df, path)

    def _parts(self, before: int | None) -> dict[int, str]:
        """Map batch ids to paths back to the last snapshot, which sorts after its batch's delta."""
        spark, parts = self.store.spark, {}
        for entry in reversed(folders.entries(spark, self._folder)):
            batch_id = int(entry.partition("-")[0])
            path = f"{self._folder}/{entry}"
            if (before is None or batch_id < before) and folders.is_complete(
                spark, path
            ):
                parts[batch_id] = path
                if _SNAPSHOT in entry:
                    break
        return parts

    def _unmerged(self, paths: list[str], keys: DataFrame | None) -> DataFrame:
        spark = self.store.spark
        if self.bucket_by and keys is not None:
            buckets = keys.select(self._bucket()).distinct().collect()
            bucket_dirs = {f"bucket={row.bucket}" for row in buckets}
            matching_dirs = {
                path: bucket_dirs.intersection(folders.entries(spark, path))
                for path in paths
            }
            paths = [
                f"{path}/{bucket}" for path in paths for bucket in matching_dirs[path]
            ]
        return spark.read.schema(self.schema).parquet(*paths, recursiveFileLookup=True)
