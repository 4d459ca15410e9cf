"""Join a vocabulary-sized table to every token of a corpus.

Shuffling one row per token would move several times the corpus size, with a tenth of it on a few
hot keys. Instead, documents are written once as dictionary-encoded blocks of a few megabytes: the
block's distinct words, plus a dictionary index for each token. Only the distinct words are
shuffled, to the vocabulary shard that owns them. The lookup results are joined back to their block,
where the indices map them to token positions. Blocks are bucketed, so that join does not shuffle
them.

A task holds one block or one vocabulary shard at a time, and each word is sent once per block
regardless of its frequency.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Protocol
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundamill.llm.arrays import (
    to_list_array,
    compress,
    decompress,
    list_lengths,
    pack_integers,
    rebatch,
    release_memory,
    iter_rows,
    unpack_numbers,
)
from fundamill.llm.frames import limit_arrow_batches
from fundamill.sources.folders import materialize_bucketed

BLOCK_BYTES = 8 << 20

Tokenizer = Callable[[pa.StringArray], pa.ListArray]

_SPLIT_BYTES = 1 << 20
# With more shards, a block would send too few words to each shard to compress well.
_MAX_SHARDS = 16_384
# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"
_MESSAGE_SCHEMA = (
    "shard LONG, is_question BOOLEAN, block LONG, words BINARY, lists ARRAY<BINARY>"
)


@dataclass(frozen=True)
class Block:
    """A batch of complete documents with dictionary-encoded words."""

    number: int
    rows: pa.RecordBatch
    """The document columns, with `text` replaced by `n_words`."""
    words: list[bytes]
    """The distinct words, sorted for better compression."""
    codes: np.ndarray
    """The index into `words` of each token in the concatenated documents."""
    answers: pa.ListArray | None
    """The lookup result for each distinct word, available after a join."""

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each document."""
        return self.rows["n_words"].to_numpy()


class Shard(Protocol):
    """A partition of the vocabulary. All occurrences of a word are routed to the same shard."""

    def learn(self, words: list[bytes], stats: pa.ListArray) -> None:
        """Accumulate one block's per-word statistics. Any updates arrive before all lookups."""

    def answer(self, words: list[bytes]) -> pa.ListArray:
        """Look up a list of non-negative integers for each word."""


def _pack_words(words: list[bytes]) -> bytes:
    return compress(_SEPARATOR.join([*words, b""]))


def _unpack_words(packed: bytes) -> list[bytes]:
    return decompress(packed).split(_SEPARATOR)[:-1]


def _pack_lists(lists: pa.ListArray) -> list[bytes]:
    return [
        pack_integers(lists.flatten().to_numpy()),
        pack_integers(list_lengths(lists)),
    ]


def _unpack_lists(parts: list[list[bytes]]) -> pa.ListArray:
    """Decode and concatenate several outputs of `_pack_lists`."""
    empty = np.zeros(0, np.uint8)
    values = np.concatenate([empty, *(unpack_numbers(values) for values, _ in parts)])
    lengths = np.concatenate(
        [empty, *(unpack_numbers(lengths) for _, lengths in parts)]
    )
    return to_list_array(values, lengths)


def _indices_by_shard(words: list[bytes], n_shards: int) -> dict[int, np.ndarray]:
    """Hash-partition the words and return each shard's word indices, ordered by shard."""
    shard_ids = (
        np.fromiter(map(crc32, words), np.int64, len(words)) % n_shards
    ).astype(np.uint16)
    indices = np.argsort(shard_ids, kind="stable")
    shards, starts = np.unique(shard_ids[indices], return_index=True)
    return dict(zip(shards.tolist(), np.split(indices, starts[1:])))


def _restore_word_order(
    words: list[bytes], results: list | None, n_shards: int
) -> pa.ListArray:
    indices = np.concatenate(
        [np.zeros(0, int), *_indices_by_shard(words, n_shards).values()]
    )
    return _unpack_lists(results or []).take(np.argsort(indices))


def _sorted_dictionary(words: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct words and each token's index into them."""
    encoded = words.dictionary_encode()
    distinct = (
        encoded.chunks[0].dictionary if encoded.chunks else pa.array([], pa.binary())
    )
    order = pc.sort_indices(distinct).to_numpy()
    indices = pa.chunked_array((chunk.indices for chunk in encoded.chunks), pa.int32())
    return (
        distinct.take(order),
        pc.take(np.argsort(order).astype(np.uint32), indices).to_numpy(),
    )


def _encode_block(batch: pa.RecordBatch, tokenize: Tokenizer) -> pa.RecordBatch:
    # Tokenization needs several times the input size in memory, so process small chunks.
    words = pa.chunked_array(
        tokenize(chunk["text"]) for chunk in rebatch([batch], _SPLIT_BYTES)
    )
    lengths = list_lengths(words)
    words, codes = _sorted_dictionary(pc.list_flatten(words).cast(pa.binary()))
    release_memory()
    rows = batch.drop_columns("text").append_column("n_words", pa.array(lengths))
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(stream, rows.schema) as writer:
        writer.write_batch(rows)
    return pa.record_batch(
        {
            "rows": [stream.getvalue().to_pybytes()],
            "words": [_pack_words(words.to_numpy(zero_copy_only=False).tolist())],
            "codes": [pack_integers(codes)],
        }
    )


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize the rows of `WordBlocks.table`, yielding one `Block` at a time."""
    for block_id, rows, packed_words, codes, *joined_values in iter_rows(batches):
        words = _unpack_words(packed_words)
        results = _restore_word_order(words, *joined_values) if joined_values else None
        documents = pa.ipc.open_stream(rows).read_next_batch()
        yield Block(block_id, documents, words, unpack_numbers(codes), results)
        release_memory()


@dataclass(frozen=True)
class WordBlocks:
    """A corpus stored as a table with one row per `Block`. Read it in tasks with `iter_blocks`."""

    table: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, tokenize: Tokenizer, block_bytes: int = BLOCK_BYTES
    ) -> "WordBlocks":
        """Tokenize each non-null `text` and encode it into blocks, preserving other columns."""

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch(batches, block_bytes):
                yield _encode_block(batch, tokenize)

        limit_arrow_batches(docs.sparkSession)
        blocks = docs.mapInArrow(encode, "rows BINARY, words BINARY, codes BINARY")
        blocks_with_id = blocks.select(
            F.monotonically_increasing_id().alias("block"), "*"
        )
        return cls(materialize_bucketed(blocks_with_id, "block"))

    def join(
        self,
        shard_factory: Callable[[], Shard],
        compute_stats: Callable[[Block], pa.ListArray] | None = None,
        reused: bool = False,
    ) -> "WordBlocks":
        """Look up each block's words in their shards and attach the results as `answers`.

        `compute_stats` returns a list of numbers per word in a block, used to update its shard.
        Set `reused` to materialize the lookup results so that they are computed only once.
        """
        # Vocabulary size grows roughly as the square root of corpus size (Heaps' law).
        n_blocks = self.table.count()
        n_shards = min(n_blocks, 16 * math.isqrt(n_blocks), _MAX_SHARDS)

        def build_messages(
            block_id: int, words: list[bytes], stats: pa.ListArray | None
        ) -> pa.RecordBatch:
            by_shard = _indices_by_shard(words, n_shards)
            word_array = np.array(words, object)
            packed_words = [
                _pack_words(word_array[idx].tolist()) for idx in by_shard.values()
            ]
            packed_stats = [
                None if stats is None else _pack_lists(stats.take(idx))
                for idx in by_shard.values()
            ]
            return pa.record_batch(
                {
                    "shard": pa.array(list(by_shard), pa.int64()),
                    "is_question": np.full(len(by_shard), stats is None),
                    "block": np.full(len(by_shard), block_id),
                    "words": pa.array(packed_words, pa.binary()),
                    "lists": pa.array(packed_stats, pa.list_(pa.binary())),
                }
            )

        def emit_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block_id, words in iter_rows(batches):
                yield build_messages(block_id, _unpack_words(words), None)

        def emit_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_blocks(batches):
                yield build_messages(block.number, block.words, compute_stats(block))

        def process_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id, shard_messages in groupby(iter_rows(batches), itemgetter(0)):
                shard = shard_factory()
                for _, is_lookup, block_id, words, stats in shard_messages:
                    if not is_lookup:
                        shard.learn(_unpack_words(words), _unpack_lists([stats]))
                        continue
                    result = _pack_lists(shard.answer(_unpack_words(words)))
                    yield pa.record_batch(
                        {"block": [block_id], "shard": [shard_id], "lists": [result]}
                    )

        messages = self.table.select("block", "words").mapInArrow(
            emit_lookups, _MESSAGE_SCHEMA
        )
        if compute_stats:
            messages = messages.union(
                self.table.mapInArrow(emit_updates, _MESSAGE_SCHEMA)
            )
        results = (
            messages.repartition(max(n_shards, 1), "shard")
            .sortWithinPartitions("shard", "is_question")
            .mapInArrow(process_messages, "block LONG, shard LONG, lists ARRAY<BINARY>")
            .groupBy("block")
            .agg(
                F.sort_array(F.collect_list(F.struct("shard", "lists")))["lists"].alias(
                    "answers"
                )
            )
        )
        results = materialize_bucketed(results, "block") if reused else results
        joined = self.table.join(results.hint("merge"), "block", "left")
        return WordBlocks(joined.withColumn("n_shards", F.lit(n_shards)))
