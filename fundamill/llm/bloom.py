"""Bloom filters for testing whether a hash may be present or may be duplicated.

A filter is sharded by hash range. Each shard is built by one task from the hashes alone, using a
few megabytes regardless of corpus size. It is then folded in half while it remains sparse, so the
broadcast size scales with the number of hashes in the filter rather than the number of input hashes.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundamill.llm.arrays import iter_rows
from fundamill.llm.frames import limit_arrow_batches

BITS_PER_HASH = 16
MAX_FILTER_BYTES = 64 << 20

_N_PROBES = 4
# With at most this fraction of bits set, the false positive rate stays within 0.4%.
_MAX_DENSITY = 0.25
_SHARD_HASHES = 2**22
_HASHES_PER_BATCH = 2**18
_SHARD_SCHEMA = "shard LONG, packed BINARY"


def _assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of each hash, splitting the signed 64-bit space into equal ranges."""
    return ((hashes >> 32) + 2**31) * n_shards >> 32


def _probe_positions(
    hashes: np.ndarray, n_bytes: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return byte indices and masks, one row per probe, by double hashing (Kirsch and Mitzenmacher)."""
    base = hashes & 0xFFFFFFFF
    stride = (hashes >> 32) | 1
    bit_indices = (base + np.arange(_N_PROBES)[:, None] * stride) % (8 * n_bytes)
    return bit_indices >> 3, (1 << (bit_indices & 7)).astype(np.uint8)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of hashes that allows false positives but no false negatives."""

    shards: Broadcast
    """The concatenated bytes of all shards, and the shard offsets."""

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each signed 64-bit hash for membership. False means it is definitely absent."""
        bits, offsets = self.shards.value
        shard_ids = _assign_shards(hashes, len(offsets) - 1)
        byte_indices, masks = _probe_positions(
            hashes, offsets[shard_ids + 1] - offsets[shard_ids]
        )
        return (bits[offsets[shard_ids] + byte_indices] & masks).all(axis=0)

    def suspects(self, hashes: Column) -> Column:
        """Apply `may_hold` to a column. Only the hashes leave the JVM."""

        @F.arrow_udf("boolean")
        def may_hold(values: pa.Array) -> pa.Array:
            return pa.array(self.may_hold(values.to_numpy()))

        return may_hold(hashes)


def _iter_hash_counts(
    arrays: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buffer arrays into bounded batches and yield each batch's sorted distinct hashes and counts."""
    buffer, n_buffered = [], 0
    for hashes in arrays:
        buffer.append(hashes)
        if (n_buffered := n_buffered + len(hashes)) >= _HASHES_PER_BATCH:
            yield np.unique(np.concatenate(buffer), return_counts=True)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.unique(np.concatenate(buffer), return_counts=True)


def _build_bit_arrays(
    arrays: Iterable[np.ndarray], n_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the bit arrays for hashes seen at least once and at least twice."""
    seen_once, seen_twice = np.zeros((2, n_bytes), np.uint8)
    for hashes, counts in _iter_hash_counts(arrays):
        byte_indices, masks = _probe_positions(hashes, n_bytes)
        is_duplicate = (counts > 1) | (seen_once[byte_indices] & masks).all(axis=0)
        np.bitwise_or.at(
            seen_twice, byte_indices[:, is_duplicate], masks[:, is_duplicate]
        )
        np.bitwise_or.at(seen_once, byte_indices, masks)
    return seen_once, seen_twice


def _fold_filter(bits: np.ndarray, max_bytes: int) -> np.ndarray:
    """Halve a filter while it stays sparse or exceeds `max_bytes`. Its size must be a power of two."""
    while len(bits) > 1:
        folded = np.bitwise_or(*bits.reshape(2, -1))
        if (
            len(bits) <= max_bytes
            and np.bitwise_count(folded).mean() > 8 * _MAX_DENSITY
        ):
            break
        bits = folded
    return bits


def _build_filter(
    hashes: DataFrame, expected_count: int, max_bytes: int, min_times: int
) -> BloomFilter:
    sc = hashes.sparkSession.sparkContext
    n_shards = min(
        max(math.ceil(expected_count / _SHARD_HASHES), sc.defaultParallelism), max_bytes
    )
    n_bytes = 1 << (expected_count * BITS_PER_HASH // 8 // n_shards).bit_length()

    def pack_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_hashes, counts in _iter_hash_counts(
            batch[0].to_numpy() for batch in batches
        ):
            # A shard needs at most `min_times` occurrences of a hash, however frequent it is.
            batch_hashes = np.repeat(batch_hashes, np.minimum(counts, min_times))
            shard_ids, starts = np.unique(
                _assign_shards(batch_hashes, n_shards), return_index=True
            )
            packed = [chunk.tobytes() for chunk in np.split(batch_hashes, starts[1:])]
            yield pa.record_batch({"shard": shard_ids, "packed": packed})

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, rows in groupby(iter_rows(batches), itemgetter(0)):
            filters = _build_bit_arrays(
                (np.frombuffer(packed, np.int64) for _, packed in rows), n_bytes
            )
            bits = _fold_filter(filters[min_times - 1], max_bytes // n_shards)
            yield pa.record_batch({"shard": [shard_id], "packed": [bits.tobytes()]})

    limit_arrow_batches(hashes.sparkSession)
    sharded = (
        hashes.mapInArrow(pack_by_shard, _SHARD_SCHEMA)
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    bits_by_shard = dict(sharded.mapInArrow(build_shards, _SHARD_SCHEMA).collect())
    shards = [bits_by_shard.get(shard_id, b"\0") for shard_id in range(n_shards)]
    bits = np.frombuffer(b"".join(shards), np.uint8)
    offsets = np.cumsum([0, *map(len, shards)])
    return BloomFilter(sc.broadcast((bits, offsets)))


def build_duplicate_filter(
    hashes: DataFrame, expected_count: int, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a filter of candidate duplicates from a single column of about `expected_count` longs.

    A value is added to its shard's seen-twice filter if it is already in the seen-once filter. Only
    the seen-twice filters are broadcast. They use two to four bytes per duplicated value, capped at
    `max_bytes` in total. Below the cap, the false positive rate for unique values is under 1%.
    Beyond it the rate rises, which increases shuffle volume but does not affect results.
    """
    return _build_filter(hashes, expected_count, max_bytes, min_times=2)


def build_membership_filter(
    hashes: DataFrame, expected_count: int, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a filter like `build_duplicate_filter`, but containing every input value."""
    return _build_filter(hashes, expected_count, max_bytes, min_times=1)
