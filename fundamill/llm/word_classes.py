"""Distributed exchange clustering for any vocabulary size, reassigning all words in each step.

In each step, every block counts the classes that precede and follow each of its words. The counts
are aggregated in the word's shard, which assigns it to the class that maximizes the text's
likelihood (similar to the distributed exchange algorithm of Uszkoreit and Brants, 2008). Steps
repeat until the gain is too small. For initialization, the most frequent words are clustered
sequentially on a fixed-size bigram matrix.

Words are shuffled as a shard ID and a 32-bit hash. About one word in 65,000 collides with another
and is reassigned together with it, which does not affect any counts.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fundamill.llm.arrays import pack_integers, iter_rows, unpack_numbers
from fundamill.llm.exchange import (
    count_class_bigrams,
    run_exchange_clustering,
    log_likelihood,
)
from fundamill.llm.frames import aggregate_arrays
from fundamill.llm.word_blocks import Block, iter_blocks
from fundamill.operators.skew import repartition_by_keys
from fundamill.sources.folders import materialize_bucketed

# Words are never empty, so the empty string marks end of document. It sorts first in every block.
END_TOKEN = b""
WORDS_PER_SHARD = 2**16

# Pseudo-count used to smooth each class's counts towards the marginal class distribution.
_PRIOR_STRENGTH = 20.0
_MAX_CELLS_PER_CHUNK = 2**20
_HASH_BITS = 32
_FAST_COMPRESSION_LEVEL = 1
_MESSAGE_SCHEMA = "shard LONG, is_question BOOLEAN, block LONG, parts ARRAY<BINARY>"


def training_codes(block: Block) -> np.ndarray:
    """Return the training token codes. Read circularly, each document follows an end token."""
    held_out = block.rows["held_out"].to_numpy(zero_copy_only=False)
    return block.codes[np.repeat(~held_out, block.lengths)]


def count_bigrams(table: np.ndarray, tokens: np.ndarray) -> None:
    """Add to `table[a, b]` the number of times b follows a, treating `tokens` as circular."""
    flat_indices = np.roll(tokens, 1).astype(np.int64) * len(table) + tokens
    table += np.bincount(flat_indices, minlength=table.size).reshape(table.shape)


def smoothed_transition_probs(pairs: np.ndarray) -> np.ndarray:
    """Return P(column | row), smoothed towards P(column) for rows with few observations."""
    marginal = (pairs.sum(axis=0) + 1) / (pairs.sum() + pairs.shape[1])
    return (pairs + _PRIOR_STRENGTH * marginal) / (
        pairs.sum(axis=1)[:, None] + _PRIOR_STRENGTH
    )


def best_classes(contexts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return the non-reserved class that maximizes the likelihood for each row of context counts.

    A context index is the previous word's class, or the number of classes plus the next word's
    class. The class bigram counts in `pairs` are held fixed. Ties go to the lowest class ID.
    """
    log_probs = np.log(
        np.hstack(
            [smoothed_transition_probs(pairs.T), smoothed_transition_probs(pairs)]
        )
    )
    log_sizes = np.log1p(pairs.sum(axis=1))
    return (contexts @ log_probs.T + log_sizes)[:, :-2].round(6).argmax(axis=1)


def _delta_encode(values: np.ndarray) -> bytes:
    return pack_integers(np.diff(values, prepend=0), _FAST_COMPRESSION_LEVEL)


def _delta_decode(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack_numbers(packed), dtype=np.int64)


class _Shard:
    """One shard's sorted word `hashes` and their `contexts` counts, summed from block messages."""

    def __init__(self, n_contexts: int, messages: Iterable[list[bytes]]):
        self.hashes = np.zeros(0, np.int64)
        self.contexts = np.zeros((0, n_contexts))
        buffer, n_cells = [], 0
        for hashes, cells, counts in messages:
            buffer.append(
                (_delta_decode(hashes), _delta_decode(cells), unpack_numbers(counts))
            )
            if (
                n_cells := n_cells + len(buffer[-1][0]) + len(buffer[-1][1])
            ) > _MAX_CELLS_PER_CHUNK:
                self._add(buffer)
                buffer, n_cells = [], 0
        self._add(buffer)

    def _add(self, messages: list[tuple]) -> None:
        hashes = np.sort(
            np.concatenate(
                [self.hashes, *(msg_hashes for msg_hashes, _, _ in messages)]
            )
        )
        hashes = hashes[np.diff(hashes, prepend=-1) > 0]
        width = self.contexts.shape[1]
        contexts = np.zeros((len(hashes), width))
        contexts[np.searchsorted(hashes, self.hashes)] = self.contexts
        for msg_hashes, cells, counts in messages:
            word_ids, columns = np.divmod(cells, width)
            contexts.ravel()[
                np.searchsorted(hashes, msg_hashes)[word_ids] * width + columns
            ] += counts
        self.hashes, self.contexts = hashes, contexts


@dataclass(frozen=True)
class Clustering:
    """Assigns words to classes. Two more are reserved for the end token and unassigned words."""

    n_classes: int
    n_shards: int
    seeds: dict[bytes, int]

    def in_blocks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[Block, np.ndarray]]:
        """Deserialize each row of `with_classes` into its block and word class assignments."""
        for block, classes, _ in self._placed(batches):
            yield block, classes

    def _placed(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for block, packed in zip(
                iter_blocks([batch.drop_columns("classes")]), batch["classes"]
            ):
                hashes = np.fromiter(map(xxh3_64_intdigest, block.words), np.uint64)
                keys = (hashes % (self.n_shards << _HASH_BITS)).astype(np.int64)
                keys, ranks = np.unique(keys, return_inverse=True)
                if packed.is_valid:
                    classes = np.concatenate(list(map(unpack_numbers, packed.as_py())))[
                        ranks
                    ]
                else:
                    unassigned = repeat(self.n_classes + 1)
                    classes = np.fromiter(
                        map(self.seeds.get, block.words, unassigned), np.int32
                    )
                classes = np.append(self.n_classes, classes[1:]).astype(np.int32)
                yield block, classes, (keys, ranks)

    def _messages(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit two messages per block and shard: the words' context counts and a class lookup."""
        width = self.n_classes + 2
        for block, classes, (keys, ranks) in self._placed(batches):
            codes = training_codes(block)
            dtype = np.min_scalar_type(len(keys) * 2 * width)
            class_seq = classes.astype(dtype)[codes]
            offsets = (ranks * 2 * width).astype(dtype)[codes]
            flat_indices = np.concatenate(
                [
                    offsets + np.roll(class_seq, 1),
                    offsets + width + np.roll(class_seq, -1),
                ]
            )
            cells, counts = np.unique(flat_indices, return_counts=True)
            shards, starts = np.unique(keys >> _HASH_BITS, return_index=True)
            starts = np.append(starts, len(keys))
            cells, rows = cells.astype(np.int64), []
            bounds = np.searchsorted(cells, starts * 2 * width)
            for shard, (start, end), (low, high) in zip(
                shards, *map(pairwise, (starts, bounds))
            ):
                packed_hashes = _delta_encode(keys[start:end] - (shard << _HASH_BITS))
                packed_cells = _delta_encode(cells[low:high] - start * 2 * width)
                stats = [
                    packed_hashes,
                    packed_cells,
                    pack_integers(counts[low:high], _FAST_COMPRESSION_LEVEL),
                ]
                rows.append((shard, False, block.number, stats))
                rows.append((shard, True, block.number, [packed_hashes]))
            yield pa.record_batch(
                list(zip(*rows)), ["shard", "is_question", "block", "parts"]
            )

    def step(self, assigned_blocks: DataFrame, pairs: np.ndarray) -> DataFrame:
        """Reassign all words in the `with_classes` output; return each `block`'s new `classes`."""

        def reassign_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (shard_id, is_lookup), rows in groupby(
                iter_rows(batches), itemgetter(0, 1)
            ):
                if not is_lookup:
                    shard = _Shard(2 * len(pairs), map(itemgetter(3), rows))
                    hashes = shard.hashes
                    classes = best_classes(shard.contexts, pairs)
                    del shard
                    continue
                for _, _, block_id, [packed_hashes] in rows:
                    block_classes = classes[
                        np.searchsorted(hashes, _delta_decode(packed_hashes))
                    ]
                    result = [
                        [block_id],
                        [shard_id],
                        [pack_integers(block_classes, _FAST_COMPRESSION_LEVEL)],
                    ]
                    yield pa.record_batch(result, ["block", "shard", "classes"])

        sorted_by_shard = F.sort_array(F.collect_list(F.struct("shard", "classes")))
        assignments = (
            repartition_by_keys(
                assigned_blocks.mapInArrow(self._messages, _MESSAGE_SCHEMA), "shard"
            )
            .sortWithinPartitions("shard", "is_question")
            .mapInArrow(reassign_words, "block LONG, shard LONG, classes BINARY")
            .groupBy("block")
            .agg(sorted_by_shard["classes"].alias("classes"))
        )
        return materialize_bucketed(assignments, "block")

    def class_pairs(self, assigned_blocks: DataFrame) -> np.ndarray:
        """Count class bigrams in the training documents of the `with_classes` output."""

        def accumulate(table: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
            for block, classes in self.in_blocks(batches):
                count_bigrams(table, classes[training_codes(block)])

        return aggregate_arrays(
            assigned_blocks, (self.n_classes + 2,) * 2, accumulate
        ).astype(float)


def with_classes(blocks: DataFrame, classes: DataFrame) -> DataFrame:
    """Left join word blocks to their `classes` without shuffling the blocks."""
    return blocks.join(classes.hint("merge"), "block", "left")


def _fit_seed_classes(
    blocks: DataFrame, words: list[bytes], n_classes: int
) -> tuple[dict, np.ndarray]:
    """Cluster the seed words to convergence; return their classes and the class bigram counts."""
    word_ids = {word: word_id for word_id, word in enumerate([*words, END_TOKEN])}
    unknown_id = len(word_ids)

    def accumulate(table: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        for block in iter_blocks(batches):
            ids = np.fromiter(
                map(word_ids.get, block.words, repeat(unknown_id)), np.int32
            )
            count_bigrams(table, ids[training_codes(block)])

    bigrams = aggregate_arrays(
        blocks, (unknown_id + 1, unknown_id + 1), accumulate
    ).astype(float)
    initial_classes = np.array(
        [*np.arange(len(words)) % n_classes, n_classes, n_classes + 1]
    )
    classes = run_exchange_clustering(bigrams, initial_classes, n_classes)
    return dict(zip(word_ids, classes.tolist())), count_class_bigrams(
        bigrams, classes, n_classes + 2
    )


def cluster(
    blocks: DataFrame,
    n_words: int,
    top_words: list[bytes],
    n_classes: int,
    min_gain: float,
) -> tuple[Clustering, DataFrame]:
    """Cluster all `n_words` words in the blocks; return the clustering and the final `classes`.

    Stops after the first step whose relative reduction in training perplexity is at most
    `min_gain`. A step that increases perplexity is discarded.
    """
    seeds, pairs = _fit_seed_classes(blocks, top_words, n_classes)
    clustering = Clustering(
        n_classes, max(math.ceil(n_words / WORDS_PER_SHARD), 1), seeds
    )
    assigned_blocks = blocks.withColumn("classes", F.lit(None).cast("array<binary>"))
    classes, prev_log_prob = None, -math.inf
    while True:
        new_classes = clustering.step(assigned_blocks, pairs)
        assigned_blocks = with_classes(blocks, new_classes)
        pairs = clustering.class_pairs(assigned_blocks)
        mean_log_prob = log_likelihood(pairs) / max(pairs.sum(), 1)
        if -math.expm1(prev_log_prob - mean_log_prob) <= min_gain:
            return clustering, new_classes if mean_log_prob > prev_log_prob else classes
        classes = new_classes
        prev_log_prob = mean_log_prob
