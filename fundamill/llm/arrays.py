"""Helpers for the NumPy and Arrow work inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 << 20

# What a row counts for besides its text, so that a batch of empty texts is bounded too.
_ROW_BYTES = 64
_SIZE_BYTES = 5
_COMPRESSION_LEVEL = 6


def release_memory() -> None:
    """Give back what Arrow has freed. A worker outlives its task, and would keep it otherwise."""
    pa.default_memory_pool().release_unused()


def rebatch(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about `max_bytes` of `text`. A longer text is not cut."""
    pending, room = [], max_bytes
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES)
        first, taken = 0, 0
        while first < len(ends):
            last = min(int(np.searchsorted(ends, taken + room)), len(ends) - 1)
            pending.append(batch.slice(first, last + 1 - first))
            room -= ends[last] - taken
            first, taken = last + 1, ends[last]
            if room <= 0:
                full = pa.concat_batches(pending)
                pending = []
                room = max_bytes
                yield full
                release_memory()
    if pending:
        yield pa.concat_batches(pending)
    release_memory()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows as tuples of Python values, converted one at a time since they may be large."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of runs laid end to end, the number of its run."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """The length of each list."""
    return pc.list_value_length(lists).to_numpy()


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Cut `values` into lists of these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_star_edges(links: np.ndarray) -> np.ndarray:
    """Links that connect the same nodes, but only one from each: to its component's lowest."""
    nodes, ends = np.unique(links, return_inverse=True)
    roots = np.arange(len(nodes))
    while (ends := ends[:, ends[0] != ends[1]]).size:
        np.minimum.at(roots, ends.max(axis=0), ends.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        ends = roots[ends]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def string_bytes(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all strings end to end, and the offsets of the strings in them."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def compress(data: bytes, level: int = _COMPRESSION_LEVEL) -> bytes:
    """Bytes compressed with Zstandard, which packs text far better than a shuffle's own codec."""
    return len(data).to_bytes(_SIZE_BYTES) + pa.Codec("zstd", level).compress(
        data, asbytes=True
    )


def decompress(packed: bytes) -> bytes:
    """Undo `compress`."""
    size = int.from_bytes(packed[:_SIZE_BYTES])
    return pa.decompress(packed[_SIZE_BYTES:], size, "zstd", asbytes=True)


def pack_integers(numbers: np.ndarray, level: int = _COMPRESSION_LEVEL) -> bytes:
    """Non-negative integers in the narrowest type that holds them, compressed."""
    width = np.min_scalar_type(numbers.max(initial=0)).itemsize
    return bytes([width]) + compress(numbers.astype(f"<u{width}").tobytes(), level)


def unpack_numbers(packed: bytes) -> np.ndarray:
    """Undo `pack_numbers`, giving a flat array of that narrowest type."""
    return np.frombuffer(decompress(packed[1:]), f"<u{packed[0]}")
