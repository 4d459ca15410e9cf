"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.llm.arrays import BATCH_BYTES, pack_integers, iter_rows, unpack_numbers
from fundamill.operators.keyed import first_per_key
from fundamill.session import limit_batch_bytes

_SEGMENT_BYTES = 128 << 10


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Each task holds several copies of a batch off-heap, so Spark's default batch size can exhaust
    an executor's memory.
    """
    limit_batch_bytes(spark, BATCH_BYTES)


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def valid_utf8_text(name: str = "text") -> Column:
    """Return `text_or_empty` with invalid UTF-8 replaced by U+FFFD, so Python can decode it."""
    return F.make_valid_utf8(text_or_empty(name)).alias(name)


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Build a document key that handles null or duplicate `doc_id`s. Sorts by id, nulls last."""
    is_id_null = F.col("doc_id").isNull().alias("no_id")
    return F.struct(
        is_id_null, doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")
    ).alias("document")


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def keep_first_per_group(ungrouped: DataFrame, grouped: DataFrame) -> DataFrame:
    """Union `ungrouped` with the first row by `document` in each `group`, unpacking `row`."""
    first_rows = first_per_key(grouped, ["group"], ["document"])
    return ungrouped.select("row.*").union(first_rows.select("row.*"))


def aggregate_arrays(
    df: DataFrame,
    shape: tuple[int, int],
    accumulate: Callable[[np.ndarray, Iterator[pa.RecordBatch]], None],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
    dtype: type = np.int64,
) -> np.ndarray:
    """Aggregate all rows into an array of non-negative integers with a fixed `shape`.

    Each task calls `accumulate` with a zeroed array and its batches. The partial arrays are split
    into segments and merged on the executors, so only one array is collected to the driver.
    """
    limit_arrow_batches(df.sparkSession)
    rows_per_segment = max(1, _SEGMENT_BYTES // (shape[1] * np.dtype(dtype).itemsize))
    schema = "start LONG, cells BINARY"

    def serialize_segment(start: int, segment: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"start": [start], "cells": [pack_integers(segment)]})

    def deserialize_segment(packed: bytes) -> np.ndarray:
        return unpack_numbers(packed).astype(dtype).reshape(-1, shape[1])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial = np.zeros(shape, dtype)
        accumulate(partial, batches)
        for start in range(0, shape[0], rows_per_segment):
            if (segment := partial[start : start + rows_per_segment]).any():
                yield serialize_segment(start, segment)

    def merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, group in groupby(iter_rows(batches), itemgetter(0)):
            yield serialize_segment(
                start,
                reduce(merge, (deserialize_segment(packed) for _, packed in group)),
            )

    segments = (
        df.mapInArrow(aggregate_partition, schema)
        .repartition("start")
        .sortWithinPartitions("start")
    )
    result = np.zeros(shape, dtype)
    for start, packed in segments.mapInArrow(merge_segments, schema).collect():
        result[start : start + rows_per_segment] = deserialize_segment(bytes(packed))
    return result
