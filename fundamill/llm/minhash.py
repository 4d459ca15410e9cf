"""Near-duplicate detection by min-max hashing (Ji et al., 2013), with exact Jaccard verification.

Each document is represented by its set of word shingles. Each permutation contributes two signature
values, the set's minimum and maximum, so a signature needs half the hash evaluations of standard
MinHash and gives an unbiased similarity estimate with slightly lower variance. Signature bands are
hashed into LSH buckets, and two sets that share a bucket are candidates.

Every candidate pair is covered without materializing the pairs as rows:

1. Identical sets are deduplicated into one node.
2. Each bucket's members are compared with its minimum node. This resolves buckets of size two, and
   connects a cluster of near duplicates of any size in linear time.
3. Buckets that still span multiple components are compared pairwise, in tiles of bounded size. A
   node is not sent to a tile that contains only its own component. This step is quadratic only in
   the number of a bucket's members that are similar but not connected.

Text is split on ASCII whitespace with A-Z lowercased, and a text shorter than the shingle size
yields one shingle. Null texts and texts without words have an empty set and match nothing. Texts
are never truncated. Null ids sort last, identical rows are deduplicated like any other duplicates,
and an empty input produces an empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from fundamill.errors import UsageError
from fundamill.llm.arrays import (
    to_list_array,
    to_star_edges,
    lengths_to_offsets,
    lengths_to_parent_indices,
    rebatch,
    iter_rows,
)
from fundamill.llm.findings import attach_findings
from fundamill.llm.frames import (
    document_key,
    limit_arrow_batches,
    keep_first_per_group,
    valid_utf8_text,
    row_struct,
)
from fundamill.llm.hashing import extend, hash_words, split_words
from fundamill.operators.graphs import connected_components
from fundamill.operators.keyed import first_per_key, bloom_semi_join
from fundamill.operators.skew import (
    salted_join,
    repartition_by_keys,
    with_group_aggregates,
)
from fundamill.sources.folders import materialize

TILE_SHINGLES = 2**19

# Fixed overhead per set, in shingles, which bounds the number of small sets in a tile.
_SET_WEIGHT = 256
_TEXT_BYTES_PER_BATCH = 512 << 10
_CELLS_PER_BATCH = 2**21


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, similarity threshold and LSH parameters for near-duplicate detection."""

    shingle_words: int = 5
    min_percent: int = 80
    """Minimum Jaccard similarity of two shingle sets, as a percentage."""
    n_bands: int = 32
    band_permutations: int = 3
    """Permutations per band. Each contributes two signature values."""

    def __post_init__(self):
        if min(vars(self).values()) < 1 or self.min_percent > 100:
            raise UsageError(
                "All sizes must be at least 1, and the percentage at most 100."
            )

    @property
    def miss_chance(self) -> float:
        """Approximate LSH false negative rate for pairs at exactly `min_percent` similarity."""
        return (
            1 - (self.min_percent / 100) ** (2 * self.band_permutations)
        ) ** self.n_bands


def compute_shingle_sets(texts: pa.StringArray, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles."""
    words, lengths = split_words(pc.ascii_lower(texts))
    # Zero padding separates consecutive texts and completes the single shingle of a short text.
    starts = lengths_to_offsets(lengths + shingle_words)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[
        np.arange(len(words)) + shingle_words * lengths_to_parent_indices(lengths)
    ] = hash_words(words)
    shifted = (padded[shift : starts[-1] + shift] for shift in range(shingle_words))
    shingles = reduce(extend, shifted)
    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + count]) for start, count in zip(starts, counts)
    )
    return [
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        for hashes in sorted_shingles
    ]


def compute_signatures(
    shingle_sets: list[np.ndarray], n_permutations: int
) -> np.ndarray:
    """Return one signature row per non-empty set: its minimum and maximum under each permutation.

    Each permutation multiplies the upper 32 bits of the hashes by an odd number.
    """
    seeds = np.arange(1, n_permutations + 1, dtype=np.uint64)
    multipliers = extend(seeds, seeds).astype(np.uint32) | 1
    elements = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
    starts = lengths_to_offsets([len(shingles) for shingles in shingle_sets])[:-1]
    extrema, permuted = [], np.empty_like(elements)
    for multiplier in multipliers:
        np.multiply(elements, multiplier, out=permuted)
        extrema += [
            np.minimum.reduceat(permuted, starts),
            np.maximum.reduceat(permuted, starts),
        ]
    return np.stack(extrema, axis=1)


def _assign_lsh_buckets(
    shingle_sets: list[np.ndarray], config: SimilarityConfig
) -> pa.ListArray:
    """Return one LSH bucket per band for each set. Empty sets get no buckets."""
    n_bands = config.n_bands
    buckets = np.zeros(0, np.uint64)
    if non_empty_sets := [shingles for shingles in shingle_sets if len(shingles)]:
        signatures = compute_signatures(
            non_empty_sets, n_bands * config.band_permutations
        ).astype(np.uint64)
        band_ids = np.tile(np.arange(n_bands, dtype=np.uint64), len(non_empty_sets))
        buckets = reduce(extend, signatures.reshape(len(band_ids), -1).T, band_ids)
    return to_list_array(
        buckets.view(np.int64),
        [n_bands * bool(len(shingles)) for shingles in shingle_sets],
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute `n_shingles`, `buckets` and `node` (a 128-bit shingle set digest) per `document`."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _TEXT_BYTES_PER_BATCH):
            shingle_sets = compute_shingle_sets(batch["text"], config.shingle_words)
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "node": [
                        xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
                    ],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "buckets": _assign_lsh_buckets(shingle_sets, config),
                }
            )

    document_type = texts.schema["document"].dataType.simpleString()
    schema = (
        f"document {document_type}, node BINARY, n_shingles LONG, buckets ARRAY<LONG>"
    )
    return texts.mapInArrow(sketch_batches, schema)


def _compute_node_shingles(
    texts: DataFrame, candidate_docs: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the serialized `shingles` of each distinct `node` among `candidate_docs`."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _TEXT_BYTES_PER_BATCH):
            serialized = [
                shingles.tobytes()
                for shingles in compute_shingle_sets(batch["text"], shingle_words)
            ]
            yield pa.record_batch(
                {"node": list(map(xxh3_128_digest, serialized)), "shingles": serialized}
            )

    node_shingles = bloom_semi_join(texts, candidate_docs).mapInArrow(
        shingle_batches, "node BINARY, shingles BINARY"
    )
    return node_shingles.dropDuplicates(["node"])


def overlaps(shingle_sets: list[np.ndarray], n_hosts: int) -> np.ndarray:
    """Return the intersection size of every set with each of the first `n_hosts` sets (the hosts).

    The incidence matrix only has columns for shingles that a host shares with another set, so a
    host's intersection with itself is not reliable.
    """
    set_indices = lengths_to_parent_indices(
        [len(shingles) for shingles in shingle_sets]
    )
    _, codes, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1) & (np.bincount(codes, set_indices < n_hosts) > 0)
    rows = set_indices[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    intersections = np.zeros((len(shingle_sets), n_hosts), np.int32)
    block_width = max(_CELLS_PER_BATCH // len(shingle_sets), 1)
    for start in range(0, n_columns := is_shared.sum(), block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        incidence = np.zeros(
            (len(shingle_sets), min(block_width, n_columns - start)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        intersections += (incidence @ incidence[:n_hosts].T).astype(np.int32)
    return intersections


def _find_similar_pairs(
    shingle_sets: list[np.ndarray], n_hosts: int, min_percent: int
) -> np.ndarray:
    """Return star edges, as a 2 x N index array, that connect each set to all its similar hosts."""
    intersections = overlaps(shingle_sets, n_hosts)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    star_edges = np.zeros((2, 0), np.int64)
    block_size = max(_CELLS_PER_BATCH // 8 // n_hosts, 1)
    for start in range(0, len(shingle_sets), block_size):
        block_intersections = intersections[start : start + block_size].astype(np.int64)
        block_unions = (
            sizes[start : start + block_size, None]
            + sizes[:n_hosts]
            - block_intersections
        )
        rows, host_indices = np.nonzero(
            100 * block_intersections >= min_percent * block_unions
        )
        star_edges = to_star_edges(
            np.hstack([star_edges, [rows + start, host_indices]])
        )
    return star_edges


def _n_tiles(tile_shingles: int) -> Column:
    """Return an aggregate expression for the number of tiles a group of sets needs."""
    return F.ceil(F.sum(F.col("n_shingles") + _SET_WEIGHT) / tile_shingles)


def _verify_candidates(
    assignments: DataFrame,
    node_shingles: DataFrame,
    min_percent: int,
    tile_shingles: int,
) -> DataFrame:
    """Compare each tile's nodes with its hosts and return edges (`src`, `dst`) connecting matches.

    `assignments` has `tile`, `node`, `n_shingles` and `is_host`. A tile's guests (non-host nodes)
    are hash-partitioned into shards of bounded size, and its hosts are replicated to every shard.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = []
            for hosts, guests in iter_rows([batch]):
                nodes = [member["node"] for member in hosts + guests]
                shingle_sets = [
                    np.frombuffer(member["shingles"], np.uint64)
                    for member in hosts + guests
                ]
                pairs = _find_similar_pairs(shingle_sets, len(hosts), min_percent).T
                edges += [{"src": nodes[src], "dst": nodes[dst]} for src, dst in pairs]
            if edges:
                yield pa.RecordBatch.from_pylist(edges)

    is_host = F.col("is_host")
    n_shards = F.col("n_lots")
    shard_ids = F.when(is_host, F.sequence(F.lit(0), n_shards - 1)).otherwise(
        F.array(F.pmod(F.hash("node"), n_shards))
    )
    with_shard_counts = with_group_aggregates(
        assignments, ["tile"], ["node"], n_lots=_n_tiles(tile_shingles)
    )
    member_struct = F.struct("node", "shingles")
    # Force a sort-merge join: near duplicates compress so well that Spark would underestimate the
    # size of their shingle sets and broadcast them.
    with_shingles = with_shard_counts.withColumn("lot", F.explode(shard_ids)).join(
        node_shingles.hint("merge"), "node"
    )
    return (
        repartition_by_keys(with_shingles, "tile", "lot")
        .groupBy("tile", "lot")
        .agg(
            F.collect_list(F.when(is_host, member_struct)).alias("hosts"),
            F.collect_list(F.when(~is_host, member_struct)).alias("guests"),
        )
        .select("hosts", "guests")
        .mapInArrow(verify_batches, "src BINARY, dst BINARY")
    )


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return the `node`s of each `bucket` with multiple members, with the bucket size as `crowd`."""
    members = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("crowd"))
    shared_buckets = materialize(bucket_sizes.filter(F.col("crowd") > 1))
    prefiltered = bloom_semi_join(members, shared_buckets.select("bucket"))
    return salted_join(prefiltered, shared_buckets, ["bucket"], ["node"])


def _assign_tiles_by_min_node(candidates: DataFrame) -> DataFrame:
    """Assign each bucket's members to a tile keyed by its minimum node, which is the tile's host."""
    with_tiles = with_group_aggregates(
        candidates, ["bucket"], ["node"], tile=F.min("node")
    )
    is_host = (F.col("node") == F.col("tile")).alias("is_host")
    return with_tiles.select("tile", "node", "n_shingles", is_host).distinct()


def _with_components(df: DataFrame, components: DataFrame, salt_col: str) -> DataFrame:
    joined = salted_join(df, components, ["node"], [salt_col], "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _find_unresolved_candidates(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of buckets with a node pair that is neither connected nor compared yet."""
    members = _with_components(
        candidates.filter(F.col("crowd") > 2), components, "node"
    )
    is_mixed = F.min("component") != F.max("component")
    return with_group_aggregates(
        members, ["bucket"], ["node"], is_mixed=is_mixed
    ).filter("is_mixed")


def _assign_primary_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign each node a primary `tile`: a hash partition (`part`) of its block (`home`).

    Nodes are grouped into blocks by their largest bucket, except that a large component forms its
    own block. Blocks sort by node count.
    """
    nodes = members.groupBy("node", "n_shingles", "component").agg(
        F.max(F.struct("crowd", "bucket"))["bucket"].alias("key")
    )
    n_tiles = _n_tiles(tile_shingles)
    nodes = with_group_aggregates(nodes, ["component"], ["node"], n_tiles=n_tiles)
    block_key = F.when(F.col("n_tiles") > 1, F.xxhash64("component")).otherwise(
        F.col("key")
    )
    node_blocks = nodes.select("node", "n_shingles", block_key.alias("key"))
    node_blocks = with_group_aggregates(
        node_blocks, ["key"], ["node"], n_tiles=n_tiles, size=F.count("*")
    )
    partition_id = F.pmod(F.xxhash64("node"), "n_tiles").alias("part")
    tile = F.struct(F.struct("size", "key").alias("home"), partition_id)
    return node_blocks.select(
        tile.alias("tile"), "node", "n_shingles", F.lit(True).alias("is_host")
    )


def assign_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign tiles so any two `node`s in a `bucket` are compared, unless they share a `component`.

    Each node is a host in its primary tile and is replicated as a guest to the later tiles that
    contain its candidates. A pair is therefore compared once, however many buckets it shares, and
    nodes are sent from the smaller block to the larger. Routing is planned between whole blocks
    (`home`), so the cost of an already resolved component is at most linear in its size.
    """
    hosts = materialize(_assign_primary_tiles(members, tile_shingles))
    tiled_members = materialize(
        members.join(hosts.select("node", "tile", "tile.home"), "node")
    )
    sole_component = F.when(
        F.min("component") == F.max("component"), F.min("component")
    ).alias("only")
    bucket_blocks = tiled_members.groupBy("bucket", "home").agg(sole_component)
    is_same_component = F.coalesce(F.col("only") == F.col("theirs"), F.lit(False))
    block_pairs = materialize(
        salted_join(
            bucket_blocks,
            bucket_blocks.toDF("bucket", "other", "theirs"),
            ["bucket"],
            ["home"],
        )
        .filter((F.col("other") >= F.col("home")) & ~is_same_component)
        .select("bucket", "home", "other")
    )
    target_tiles = (
        tiled_members.select("bucket", "home", "tile")
        .toDF("bucket", "other", "target")
        .distinct()
    )
    routes = (
        target_tiles.join(block_pairs, ["bucket", "other"])
        .select("home", "other", "target")
        .distinct()
    )
    target_blocks = block_pairs.groupBy("bucket", "home").agg(
        F.collect_list("other").alias("other")
    )
    node_targets = (
        salted_join(tiled_members, target_blocks, ["bucket", "home"], ["node"])
        .select("node", "n_shingles", "tile", "home", F.explode("other").alias("other"))
        .distinct()
    )
    guests = salted_join(node_targets, routes, ["home", "other"], ["node"]).filter(
        "target > tile"
    )
    return hosts.union(guests.select("target", "node", "n_shingles", F.lit(False)))


def _find_components(
    texts: DataFrame, sketches: DataFrame, config: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return the `component` of each `node` that is connected to a smaller node."""
    nodes = materialize(first_per_key(sketches, ["node"], ["document"]))
    candidates = materialize(_find_candidates(nodes))
    candidate_docs = bloom_semi_join(nodes, candidates.select("node")).select(
        "document"
    )
    node_shingles = materialize(
        _compute_node_shingles(texts, candidate_docs, config.shingle_words)
    )

    def find_edges(assignments: DataFrame) -> DataFrame:
        return _verify_candidates(
            materialize(assignments), node_shingles, config.min_percent, tile_shingles
        )

    components = connected_components(find_edges(_assign_tiles_by_min_node(candidates)))
    unresolved = materialize(_find_unresolved_candidates(candidates, components))
    if unresolved.isEmpty():
        return components
    return connected_components(
        find_edges(assign_tiles(unresolved, tile_shingles)).union(components)
    )


def _group_documents(
    docs: DataFrame, config: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return each row's `rank`, `n_shingles` and `group`, with its group's `first` rank and size."""
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(document_key(), valid_utf8_text())
    # The row id breaks ties between identical rows. Materializing keeps it stable on task retries.
    with_row_ids = _compute_sketches(texts, config).withColumn(
        "number", F.monotonically_increasing_id()
    )
    sketches = materialize(with_row_ids)
    components = _find_components(texts, sketches.drop("number"), config, tile_shingles)
    singleton_id = F.when(F.col("n_shingles") == 0, F.col("number")).alias("alone")
    members = _with_components(sketches.drop("buckets"), components, "number").select(
        F.struct("document", "number").alias("rank"),
        "n_shingles",
        F.struct("component", singleton_id).alias("group"),
    )
    return with_group_aggregates(
        members, ["group"], ["rank"], first=F.min("rank"), component_size=F.count("*")
    )


def group_similar(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Assign each row of `docs(doc_id, text)` to a group of near duplicates.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (the smallest id in
    the connected component), `kept` (true for exactly one row per group, which has that id) and
    `component_size`.
    """
    return _group_documents(docs, config, tile_shingles).select(
        "rank.document.doc_id",
        "n_shingles",
        F.col("first.document.doc_id").alias("component_id"),
        (F.col("rank.number") == F.col("first.number")).alias("kept"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Deduplicate `docs(doc_id, text, ...)`, keeping the row with the smallest id in each group."""
    members = _group_documents(docs, config, tile_shingles)
    duplicate_groups = (
        members.filter(F.col("component_size") > 1)
        .select("rank.document", "group")
        .distinct()
    )
    annotated_docs = attach_findings(
        docs.select(row_struct(), document_key()), duplicate_groups
    )
    is_unique = F.col("group").isNull()
    return keep_first_per_group(
        annotated_docs.filter(is_unique), annotated_docs.filter(~is_unique)
    )
