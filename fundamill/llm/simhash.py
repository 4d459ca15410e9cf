"""Near-duplicate detection with SimHash (Charikar, 2002) and exact, tiled Hamming distance search.

A tile holds distinct fingerprints with the same popcount. Pairs of tiles are compared using XOR and
popcount, and are skipped if their popcounts differ by more than the Hamming radius.

Popcount pruning alone would leave a third of all pairs, so tiles are built within LSH buckets (the
`lane` column). The 64 bits are split into radius + 1 bands, so matching fingerprints must agree on
at least one, and each band's value is hashed to a bucket. The bucket count grows with the input, so
the work scales linearly and no match is missed. Oversized buckets are split into more tiles, and
each tile pair is a separate row.

Null texts and texts without words have fingerprint zero and are matched like any other. Texts are
never truncated. Null IDs sort last, repeated rows are treated as ordinary duplicates, and empty
input produces an empty result.
"""

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fundamill.errors import UsageError
from fundamill.llm.arrays import to_star_edges
from fundamill.llm.findings import attach_findings
from fundamill.llm.frames import (
    document_key,
    limit_arrow_batches,
    keep_first_per_group,
    row_struct,
    text_or_empty,
)
from fundamill.operators.graphs import connected_components
from fundamill.operators.skew import salted_join, with_group_aggregates
from fundamill.sources.folders import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
TILE_SIZE = 32_768

_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1
_PAIRS_PER_BATCH = 2**16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is 1 if it is set in the XXH64
    of more than half the shingles, counting duplicates. A text with fewer than `shingle_words`
    words forms a single shingle.
    """
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    votes = np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), ">u8")):
        bit_counts = (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(chunk)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield batch.set_column(1, "fingerprint", pa.array(fingerprints, pa.int64()))

    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("text"))
    key_type = texts.schema["document"].dataType.simpleString()
    return texts.mapInArrow(hash_texts, f"document {key_type}, fingerprint LONG")


def _assign_band_buckets(radius: int, buckets_per_band: int) -> Column:
    """Return an array of bucket IDs for the `fingerprint` column, one per band."""
    n_bands = radius + 1
    buckets = []
    for band in range(n_bands):
        mask = np.uint64(sum(1 << bit for bit in range(band, 64, n_bands))).astype(
            np.int64
        )
        band_value = F.col("fingerprint").bitwiseAND(int(mask))
        buckets.append(
            F.pmod(F.xxhash64(band_value), buckets_per_band) * n_bands + band
        )
    return F.array(*buckets)


def build_tile_pairs(fingerprints: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Build candidate tile pairs (`left`, `right`) covering all matches within `radius` bits."""
    # Target half a tile per bucket on average, so that only skewed buckets need to be split.
    buckets_per_band = max(1, math.ceil(2 * fingerprints.count() / tile_size))
    bucketed = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("lane", F.explode(_assign_band_buckets(radius, buckets_per_band)))
    )
    n_parts = F.ceil(F.count("*") / tile_size)
    tiles = (
        with_group_aggregates(bucketed, ["lane"], ["fingerprint"], parts=n_parts)
        .groupBy(
            "lane",
            "parts",
            F.bit_count("fingerprint").alias("ones"),
            F.pmod(F.hash("fingerprint"), "parts").alias("part"),
        )
        .agg(F.collect_list("fingerprint").alias("tile"))
    )
    key = F.struct("ones", "part")
    other_key = F.struct(
        F.col("other_ones").alias("ones"), F.col("other_part").alias("part")
    )
    popcount_range = F.sequence(F.col("ones") - radius, F.col("ones") + radius)
    replicated = tiles.withColumn("other_ones", F.explode(popcount_range)).withColumn(
        "other_part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    pairs = replicated.groupBy(
        "lane", F.least(key, other_key), F.greatest(key, other_key)
    ).agg(
        F.flatten(F.collect_list(F.when(key <= other_key, F.col("tile")))).alias(
            "left"
        ),
        F.flatten(F.collect_list(F.when(key >= other_key, F.col("tile")))).alias(
            "right"
        ),
    )
    return pairs.select("left", "right").filter(
        (F.size("left") > 0) & (F.size("right") > 0)
    )


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Compare two tiles in cache-sized batches, yielding pairs within `radius` as 2 x N arrays."""
    # Use unsigned views because NumPy counts the bits of a signed integer's absolute value.
    unsigned_left = left.view(np.uint64)
    unsigned_right = right.view(np.uint64)
    step = max(1, _PAIRS_PER_BATCH // len(right))
    for start in range(0, len(left), step):
        distances = np.bitwise_count(
            unsigned_left[start : start + step, None] ^ unsigned_right
        )
        if len(matches := np.flatnonzero(distances <= radius)):
            yield np.stack(
                [left[start + matches // len(right)], right[matches % len(right)]]
            )


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int = MAX_DISTANCE, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Build edges (`src`, `dst`) connecting all fingerprints within Hamming distance `radius`.

    A dense cluster produces about one edge per member per batch of tiles, rather than one per pair.
    """
    if not 0 <= radius < 64:
        raise UsageError("The distance must be from 0 to 63 bits.")

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = []
            for left, right in zip(batch["left"], batch["right"]):
                tiles = left.values.to_numpy(), right.values.to_numpy()
                if pairs := list(_find_close_pairs(*tiles, radius)):
                    edges.append(to_star_edges(np.hstack(pairs)))
            if edges:
                src, dst = to_star_edges(np.hstack(edges))
                yield pa.record_batch({"src": src, "dst": dst})

    return build_tile_pairs(fingerprints, radius, tile_size).mapInArrow(
        compare_tiles, "src LONG, dst LONG"
    )


def _group_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Return each row's `document` and `fingerprint` with its connected component's ID and size."""
    fingerprints = materialize(_compute_fingerprints(docs, shingle_words))
    components = connected_components(
        build_fingerprint_edges(fingerprints, max_distance, tile_size)
    )
    members = salted_join(
        fingerprints,
        components.toDF("fingerprint", "group"),
        ["fingerprint"],
        ["document"],
        "left",
    )
    return with_group_aggregates(
        members.withColumn("group", F.coalesce("group", "fingerprint")),
        ["group"],
        ["document"],
        component_id=F.min("document.doc_id"),
        component_size=F.count("*"),
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Assign each row of `docs(doc_id, text)` to a near-duplicate group.

    The output columns are `doc_id`, `fingerprint` (16 hex digits), `component_id` and
    `component_size`. `component_id` is the smallest `doc_id` reachable through edges with a Hamming
    distance of at most `max_distance`.
    """
    return _group_documents(docs, shingle_words, max_distance, tile_size).select(
        "document.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Deduplicate `docs(doc_id, text, ...)`, keeping the smallest ID per near-duplicate group."""
    members = _group_documents(docs, shingle_words, max_distance, tile_size)
    groups = (
        members.filter(F.col("component_size") > 1)
        .select("document", "group")
        .distinct()
    )
    rows = attach_findings(docs.select(row_struct(), document_key()), groups)
    is_singleton = F.col("group").isNull()
    return keep_first_per_group(rows.filter(is_singleton), rows.filter(~is_singleton))
