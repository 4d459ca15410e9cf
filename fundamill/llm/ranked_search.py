"""Batch BM25 ranking using pipelined term partitioning (Moffat et al., 2007).

Terms are assigned to a few partitions (owners) by document frequency. A batch of queries (a bundle
of items) starts with empty accumulators and passes through one stage per owner, from the rarest
terms to the most frequent. Each stage cogroups the bundle with the owner's posting lists and adds
their integer score contributions. Accumulators therefore stay sparse while being shuffled and only
become dense in the final stage, which immediately selects the top documents. Accumulators are never
pruned, so the ranking is exact.

Documents are sharded as they are read, and each bundle runs through the pipeline once per shard.
This bounds the size of every group, regardless of term skew or the number of queries.

Terms are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. Null
and empty texts have no terms, and texts are never truncated. Rows with the same `item_id`,
including null, form one query with the union of their terms. Duplicate documents are counted and
ranked separately. Ties are broken by ascending `doc_id`, nulls last. If either table is empty, the
result is empty.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from fundamill.errors import UsageError
from fundamill.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack_integers,
    rebatch,
    release_memory,
    iter_rows,
    string_bytes,
    unpack_numbers,
)
from fundamill.llm.bloom import BloomFilter, build_membership_filter
from fundamill.llm.frames import doc_id, limit_arrow_batches, valid_utf8_text
from fundamill.llm.hashing import hash_each, split_words
from fundamill.operators.keyed import top_n_per_key
from fundamill.operators.ordered import number_rows
from fundamill.operators.skew import salted_join, repartition_by_keys
from fundamill.sources.folders import materialize

MAX_BROADCAST_BYTES = 32 << 20

# Per-document overhead added to the text size, which caps the number of short documents per shard.
_DOCUMENT_BYTES = 2048
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else 0x20 for byte in range(256)
).lower()
_ROUND_KEYS = ["shard", "bundle"]
_INDEX_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.string(),
        "n_documents": pa.int64(),
        "postings": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
    }
)
_INDEX_SPARK_SCHEMA = (
    "shard LONG, term STRING, n_documents LONG, postings BINARY, doc_ids ARRAY<LONG>, "
    "lengths ARRAY<LONG>"
)


@dataclass(frozen=True)
class BM25Scoring:
    """Parameters for BM25 in integer arithmetic, which makes scores independent of summation order.

    For N documents with L terms in total, document frequency df, document length n and term
    frequency tf:

        weight = floor(1000 ln((2N + 2) / (2df + 1)))
        norm   = 100 - b + b n N div L
        score += weight * (10^9 tf div (1000 tf + k norm))
    """

    k_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self):
        # Out-of-range values could make the denominator zero or negative for short documents.
        if self.k_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise UsageError("k must not be negative, and b must be a percentage.")


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings for terms, queries and documents. They do not affect the results."""

    owner_shares: tuple[float, ...] = (0.003, 0.03)
    """Relative document frequency thresholds above which a term is assigned to the next owner."""
    bundle_items: int = 256
    shard_bytes: int = 32 << 20

    def __post_init__(self):
        if min(self.bundle_items, self.shard_bytes) < 1:
            raise UsageError("Bundles and shards must have a size of at least 1.")


def _tokenize(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return a flat array of all terms and the number of terms in each text."""
    data, offsets = string_bytes(texts)
    normalized = pa.py_buffer(data.tobytes().translate(_TERM_TRANSLATION_TABLE))
    return split_words(
        pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), normalized)
    )


def _explode_item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches):
        terms, lengths = _tokenize(batch["text"])
        yield pa.record_batch(
            {
                "item": batch["item"].take(lengths_to_parent_indices(lengths)),
                "term": terms,
            }
        )


def _count_terms(
    texts: pa.StringArray, term_filter: BloomFilter
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return per-document frequencies of terms passing `term_filter`, and full document lengths."""
    terms, lengths = _tokenize(texts)
    encoded = terms.dictionary_encode()
    is_candidate = term_filter.may_hold(hash_each(encoded.dictionary).view(np.int64))
    codes = np.where(is_candidate, np.cumsum(is_candidate) - 1, -1)[
        encoded.indices.to_numpy()
    ]
    term_doc_keys = (codes * len(texts) + lengths_to_parent_indices(lengths))[
        codes >= 0
    ]
    term_doc_keys, term_freqs = np.unique(term_doc_keys, return_counts=True)
    codes, doc_indices = np.divmod(term_doc_keys, len(texts))
    codes, doc_indices, term_freqs = np.array(
        [codes, doc_indices, term_freqs], np.int32
    )
    term = pa.DictionaryArray.from_arrays(
        codes, encoded.dictionary.filter(is_candidate)
    )
    return (
        pa.record_batch({"term": term, "document": doc_indices, "times": term_freqs}),
        lengths,
    )


def _build_shard_index(
    shard: int, batches: Iterator[pa.RecordBatch], term_filter: BloomFilter
) -> pa.RecordBatch:
    """Build a shard's inverted index: one document metadata row and one postings row per term.

    Postings are packed as delta-encoded document indices followed by term frequencies.
    """
    doc_ids, lengths, count_batches = [], [], []
    for batch in batches:
        counts, batch_lengths = _count_terms(batch["text"], term_filter)
        count_batches.append(
            counts.set_column(
                1, "document", pa.array(counts[1].to_numpy() + len(lengths))
            )
        )
        doc_ids += batch["doc_id"].to_pylist()
        lengths += batch_lengths.tolist()
    term, doc_indices, term_freqs = map(
        pa.ChunkedArray.combine_chunks, pa.Table.from_batches(count_batches)
    )
    order = np.argsort(term.indices.to_numpy(), kind="stable")
    doc_indices = doc_indices.to_numpy()[order]
    term_freqs = term_freqs.to_numpy()[order]
    offsets = lengths_to_offsets(np.bincount(term.indices.to_numpy())).tolist()
    deltas = np.diff(doc_indices, prepend=0)
    deltas[offsets[:-1]] = doc_indices[offsets[:-1]]
    rows = [
        {
            "n_documents": np.count_nonzero(lengths),
            "doc_ids": doc_ids,
            "lengths": lengths,
        }
    ]
    for term_text, start, end in zip(term.dictionary.to_pylist(), offsets, offsets[1:]):
        postings = pack_integers(np.append(deltas[start:end], term_freqs[start:end]))
        rows.append(
            {"term": term_text, "n_documents": end - start, "postings": postings}
        )
    return pa.RecordBatch.from_pylist(
        [{"shard": shard, **row} for row in rows], _INDEX_ARROW_SCHEMA
    )


def _build_inverted_index(
    docs: DataFrame, term_filter: BloomFilter, shard_bytes: int
) -> DataFrame:
    """Split each input partition into shards and index them with `_build_shard_index`."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_seen = 0

        def assign_shard(batch: pa.RecordBatch) -> int:
            nonlocal bytes_seen
            local_shard = bytes_seen // shard_bytes
            bytes_seen += batch["text"].nbytes + _DOCUMENT_BYTES * len(batch)
            return batch["task"][0].as_py() << 32 | local_shard

        slice_rows = max(shard_bytes // _DOCUMENT_BYTES // 4, 1)
        slices = (
            batch.slice(start, slice_rows)
            for batch in rebatch(batches)
            for start in range(0, len(batch), slice_rows)
        )
        for shard, shard_batches in groupby(slices, assign_shard):
            yield _build_shard_index(shard, shard_batches, term_filter)

    texts = docs.select(
        doc_id(), valid_utf8_text(), F.spark_partition_id().alias("task")
    )
    return materialize(texts.mapInArrow(index_partition, _INDEX_SPARK_SCHEMA))


def _route_postings(
    bundled_terms: DataFrame,
    lists: DataFrame,
    n_documents: int,
    owner_shares: tuple[float, ...],
) -> DataFrame:
    """Join each shard's `postings` to every `bundle` that queries the term.

    Each row also has the term's `weight` and `owner`, and the `slots` of the queries containing it.
    """
    doc_freq = F.sum("n_documents")
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_documents + 2) / (2 * doc_freq + 1)))
    owner = sum(
        ((doc_freq > share * n_documents).cast("int") for share in owner_shares),
        F.lit(0),
    )
    term_stats = lists.groupBy("term").agg(weight.alias("weight"), owner.alias("owner"))
    routes = bundled_terms.groupBy("term", "bundle").agg(
        F.collect_list("slot").alias("slots")
    )
    routes = materialize(salted_join(routes, term_stats, ["term"], ["bundle"]))
    estimated_bytes = routes.agg(
        F.sum(F.octet_length("term") + 8 * F.size("slots") + 96)
    ).first()[0]
    if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES:
        return lists.join(F.broadcast(routes), "term")
    return salted_join(lists, routes, ["term"], ["shard"])


@dataclass(frozen=True)
class _TermOwner:
    """Pipeline stage that scores a query bundle against one owner's posting lists in a shard."""

    scoring: BM25Scoring
    n_documents: int
    n_terms: int
    bundle_items: int

    def add(self, bundle: pa.Table, lists: pa.Table) -> np.ndarray:
        """Add this stage's contributions and return the query-by-document score matrix."""
        k = self.scoring.k_tenths
        b = self.scoring.b_percent
        scaled_lengths = [
            b * n * self.n_documents // self.n_terms
            for n in bundle["lengths"][0].as_py()
        ]
        length_norms = k * (100 - b + np.array(scaled_lengths))
        scores = np.zeros((self.bundle_items, len(length_norms)), np.int64)
        cell_deltas, values = (
            unpack_numbers(bundle[name][0].as_py()) for name in ("cells", "scores")
        )
        scores.put(np.cumsum(cell_deltas, dtype=np.int64), values.astype(np.int64))
        posting_batches = lists.select(["postings", "weight", "slots"]).to_batches()
        for postings, weight, slots in iter_rows(posting_batches):
            doc_deltas, term_freqs = (
                unpack_numbers(postings).astype(np.int64).reshape(2, -1)
            )
            doc_indices = np.cumsum(doc_deltas)
            term_scores = weight * (
                10**9 * term_freqs // (1000 * term_freqs + length_norms[doc_indices])
            )
            scores[np.array(slots)[:, None], doc_indices] += term_scores
        return scores

    def pass_on(self, bundle: pa.Table, lists: pa.Table) -> pa.Table:
        """Return the bundle with updated sparse accumulators (delta-encoded indices and scores)."""
        scores = self.add(bundle, lists).ravel()
        nonzero_indices = np.flatnonzero(scores)
        sparse = {
            "cells": np.diff(nonzero_indices, prepend=0),
            "scores": scores[nonzero_indices],
        }
        columns = {name: bundle[name] for name in bundle.column_names}
        return pa.table(
            columns | {name: [pack_integers(values)] for name, values in sparse.items()}
        )

    def select(self, count: int, bundle: pa.Table, lists: pa.Table) -> pa.Table:
        """Return this shard's top `count` documents per query, keyed by its global `position`."""
        doc_ids = bundle["doc_ids"][0].values
        id_order = pc.sort_indices(doc_ids).to_numpy()
        first_position = bundle["bundle"][0].as_py() * self.bundle_items + 1
        results = []
        for position, scores in enumerate(self.add(bundle, lists), first_position):
            threshold = (
                np.partition(scores, -count)[-count] if count < len(scores) else 0
            )
            candidates = id_order[scores[id_order] >= max(threshold, 1)].astype(
                np.int64
            )
            top_indices = candidates[
                np.argsort(-scores[candidates], kind="stable")[:count]
            ]
            results.append(
                [np.full(len(top_indices), position), top_indices, scores[top_indices]]
            )
        positions, indices, scores = np.hstack(results)
        release_memory()
        return pa.table(
            {"position": positions, "doc_id": doc_ids.take(indices), "score": scores}
        )


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    count: int = 10,
    scoring: BM25Scoring = BM25Scoring(),
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return the top `count` matches in `docs(doc_id, text)` for each of `queries(item_id, text)`.

    The output columns are `item_id`, `rank` (1-based), `doc_id` and `score` (always positive).
    """
    limit_arrow_batches(docs.sparkSession)
    # Wrap the ID in a struct to make the join key null-safe.
    keyed_queries = queries.select(F.struct("item_id").alias("item"), valid_utf8_text())
    schema = f"item {keyed_queries.schema['item'].dataType.simpleString()}, term STRING"
    query_terms = materialize(
        keyed_queries.mapInArrow(_explode_item_terms, schema).distinct()
    )
    query_positions = number_rows(query_terms.select("item").distinct(), ["item"])
    offset = F.col("position") - 1
    bundled_terms = salted_join(
        query_terms, query_positions, ["item"], ["term"]
    ).withColumns(
        {
            "bundle": F.floor(offset / layout.bundle_items),
            "slot": offset % layout.bundle_items,
        }
    )

    term_filter = build_membership_filter(
        query_terms.select(F.xxhash64("term")), query_terms.count()
    )
    index = _build_inverted_index(docs, term_filter, layout.shard_bytes)
    shards = index.filter(F.col("term").isNull())
    posting_lists = index.dropna(subset="term").drop("doc_ids", "lengths")
    shard_length = F.aggregate("lengths", F.lit(0).cast("long"), lambda acc, x: acc + x)
    n_documents, n_terms = shards.agg(F.sum("n_documents"), F.sum(shard_length)).first()
    routed_postings = _route_postings(
        bundled_terms, posting_lists, n_documents or 0, layout.owner_shares
    )
    owner = _TermOwner(scoring, n_documents or 0, n_terms or 1, layout.bundle_items)

    def repartition_and_group(df: DataFrame) -> GroupedData:
        return repartition_by_keys(df, *_ROUND_KEYS).groupBy(*_ROUND_KEYS)

    def apply_stage(
        bundles: DataFrame, owner_id: int, func: Callable, schema: str
    ) -> DataFrame:
        # Both sides derive from the index, so re-alias the columns to avoid an ambiguous cogroup.
        aliased = [
            F.col(name).alias(name)
            for name in (*_ROUND_KEYS, "postings", "weight", "slots")
        ]
        owner_postings = routed_postings.filter(F.col("owner") == owner_id).select(
            *aliased
        )
        cogrouped = repartition_and_group(bundles).cogroup(
            repartition_and_group(owner_postings)
        )
        return cogrouped.applyInArrow(
            lambda bundle, postings: func(bundle, postings), schema
        )

    n_bundles = max(math.ceil(query_positions.count() / layout.bundle_items), 1)
    empty_accumulator = F.lit(pack_integers(np.zeros(0, np.int64)))
    bundles = shards.select(
        "shard",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_bundles - 1))).alias(
            "bundle"
        ),
        "doc_ids",
        "lengths",
        empty_accumulator.alias("cells"),
        empty_accumulator.alias("scores"),
    )
    last_owner_id = len(layout.owner_shares)
    for owner_id in range(last_owner_id):
        bundles = apply_stage(
            bundles, owner_id, owner.pass_on, bundles.schema.simpleString()
        )
    schema = "position LONG, doc_id LONG, score LONG"
    candidates = apply_stage(
        bundles, last_owner_id, partial(owner.select, count), schema
    )
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    ranked = top_n_per_key(candidates, ["position"], order, count, "rank")
    return ranked.join(query_positions, "position").select(
        "item.item_id", "rank", "doc_id", "score"
    )
