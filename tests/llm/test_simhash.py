import random
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64

from fundamill.llm import findings, simhash
from fundamill.llm.queries import compute_simhash_groups
from tests.helpers import create_dataframe, sorted_rows
from tests.llm.corpus import documents, sort_rows, generate_text


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [xxh64(b" ".join(words[i : i + 3]), seed=42).intdigest() for i in starts]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def random_walk_fingerprints(n_walks: int, n_steps: int) -> list[int]:
    """Generate signed fingerprints from random walks that flip one to four bits per step."""
    rng = random.Random(3)
    values = {0, 1, 2**63, 2**64 - 1}
    for _ in range(n_walks):
        value = rng.getrandbits(64)
        for _ in range(n_steps):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            values.add(value)
    return [value - 2**64 * (value >> 63) for value in values]


@given(st.text("aAéÉ \n\t\xa0"))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_simhash(text)


def test_fingerprint_does_not_truncate_long_text():
    assert simhash.fingerprint(b"a " * 70_000 + b"b " * 70_010) == simhash.fingerprint(
        b"b b b"
    )


@pytest.mark.parametrize(("radius", "tile_size"), [(0, 64), (2, 8), (3, 10_000)])
def test_tiling_preserves_connected_components(spark, radius, tile_size):
    values = random_walk_fingerprints(25, 20)
    fingerprints_df = create_dataframe(
        spark, [(value,) for value in values], "fingerprint BIGINT"
    )
    edges = simhash.build_fingerprint_edges(
        fingerprints_df, radius, tile_size
    ).collect()
    near_pairs = [pair for pair in combinations(values, 2) if distance(*pair) <= radius]
    assert connected_components(values, edges) == connected_components(
        values, near_pairs
    )


def test_tiles_are_paired_by_popcount_and_comparisons_stay_linear(spark):
    values = random_walk_fingerprints(4000, 1)
    fingerprints_df = create_dataframe(
        spark, [(value,) for value in values], "fingerprint BIGINT"
    )
    pairs = simhash.build_tile_pairs(fingerprints_df, 2, 100).collect()
    assert all(
        0 <= distance(right[0], 0) - distance(left[0], 0) <= 2 for left, right in pairs
    )
    assert sum(len(left) * len(right) for left, right in pairs) < 50 * len(values)


def test_near_duplicate_groups_match_brute_force(spark):
    rows = [
        (n, f"{generate_text(n % 8, 400)} {generate_text(n, n // 8)}")
        for n in range(80)
    ]
    rows += [(90, None), (91, ""), (92, " \n"), (93, "One"), (94, "one"), (94, "one")]
    hashes = {doc_id: reference_simhash(text) for doc_id, text in rows}
    near_pairs = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if distance(hashes[a], hashes[b]) <= 2
    ]
    assert any(hashes[a] != hashes[b] for a, b in near_pairs)
    groups = connected_components(hashes, near_pairs)
    sizes = Counter(groups[doc_id] for doc_id, _ in rows)
    assert sorted_rows(
        simhash.group_near_duplicates(documents(spark, rows))
    ) == sort_rows(
        (n, f"{hashes[n]:016x}", groups[n], sizes[groups[n]]) for n, _ in rows
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_schema(
    spark, monkeypatch
):
    monkeypatch.setattr(findings, "MAX_BROADCAST_BYTES", 0)
    text = generate_text(1, 5000)
    rows = [
        (None, text),
        (2, text + " more"),
        (1, text.upper()),
        (3, "twice"),
        (3, "twice"),
    ]
    docs_df = documents(
        spark, [*rows, (3, "same id, other text"), (None, "no id"), (4, None)]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert [row[0] for row in sorted_rows(deduplicated_df)] == [None, 1, 3, 3, 4]


def test_empty_input_returns_no_groups(spark):
    assert simhash.group_near_duplicates(documents(spark, [])).collect() == []


def test_simhash_job_matches_reference_on_sample_data(spark, samples):
    rows = pq.read_table(samples / "sf0.001" / "documents.parquet").to_pylist()
    hashes = {row["doc_id"]: reference_simhash(row["text"]) for row in rows}
    near_pairs = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if distance(hashes[a], hashes[b]) <= 2
    ]
    result_df = compute_simhash_groups(spark, str(samples / "sf0.001"))
    assert sorted_rows(result_df, "doc_id", "fingerprint", "component_id") == sorted(
        (n, f"{hashes[n]:016x}", group)
        for n, group in connected_components(hashes, near_pairs).items()
    )
