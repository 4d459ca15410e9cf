import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from fundamill.errors import UsageError
from fundamill.llm import minhash
from fundamill.llm.minhash import SimilarityConfig, drop_near_duplicates, group_similar
from tests.helpers import create_dataframe, sorted_rows
from tests.llm.corpus import documents, sort_rows, generate_text

STRICT_SIMILARITY = SimilarityConfig(min_percent=85)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force_group_similar(rows: list[tuple]) -> list[tuple]:
    """Compute the expected output of `group_similar` by comparing all pairs of rows."""
    shingle_sets = [shingles(text) for _, text in rows]
    groups = [{n} for n in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 85 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    representatives = [
        min(group, key=lambda n: (rows[n][0] is None, rows[n][0], n))
        for group in groups
    ]
    return sort_rows(
        (
            rows[n][0],
            len(shingle_sets[n]),
            rows[representative][0],
            n == representative,
            len(groups[n]),
        )
        for n, representative in enumerate(representatives)
    )


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def edited(text: str, seed: int, n_edits: int) -> str:
    words = text.split()
    for pos in random.Random(seed).sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


def test_shingle_sets_have_one_hash_per_distinct_shingle():
    texts = [
        "",
        " \n",
        "a",
        "a b c d",
        "A b\tc d e",
        "a b c d e a b c d e",
        "é É",
        generate_text(1, 9000),
    ]
    shingle_sets = minhash.compute_shingle_sets(pa.array(texts), 5)
    assert [len(hashes) for hashes in shingle_sets] == [
        len(shingles(text)) for text in texts
    ]
    overlap_counts = minhash.overlaps(shingle_sets, len(shingle_sets))
    for i, j in combinations(range(len(texts)), 2):
        assert overlap_counts[j, i] == len(shingles(texts[i]) & shingles(texts[j]))


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    texts = [
        numbered_words(20 * n + shift, 20 * n + shift + 7)
        for n in range(3000)
        for shift in (0, 1)
    ]
    signatures = minhash.compute_signatures(
        minhash.compute_shingle_sets(pa.array(texts), 5), 32
    )
    matches = signatures[::2] == signatures[1::2]
    assert matches[:, ::2].mean() == pytest.approx(0.5, abs=0.01)
    assert matches[:, 1::2].mean() == pytest.approx(0.5, abs=0.01)
    # An estimate from 64 independent MinHash values would have a variance of 0.25 / 64.
    assert matches.mean(axis=1).var() < 0.8 * 0.25 / 64


def test_band_collision_rate_at_threshold_matches_theory():
    texts = [
        numbered_words(200 * n, 200 * n + size)
        for n in range(1000)
        for size in (104, 89)
    ]
    signatures = minhash.compute_signatures(
        minhash.compute_shingle_sets(pa.array(texts), 5), 96
    )
    band_matches = (
        (signatures[::2] == signatures[1::2]).reshape(1000, 32, 6).all(axis=2)
    )
    assert band_matches.mean() == pytest.approx(0.85**6, abs=0.02)
    assert band_matches.any(axis=1).all() and STRICT_SIMILARITY.miss_chance < 1e-6


def test_handles_edge_cases_threshold_boundaries_and_transitive_matches(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t"),
        (2, ""),
        (None, "One two"),
        (5, "one\nTWO"),
        (6, "one"),
    ]
    rows += [(7, "twice"), (7, "twice"), (None, "no id"), (8, "É"), (9, "é")]
    rows += [
        (10, long_text),
        (11, edited(long_text, 1, 500)),
        (12, long_text[: len(long_text) // 2]),
    ]
    rows += [(20, numbered_words(0, 104)), (21, numbered_words(0, 89))]
    rows += [(22, numbered_words(200, 304)), (23, numbered_words(200, 288))]
    rows += [(60 - n, numbered_words(1000 + 5 * n, 1104 + 5 * n)) for n in range(25)]
    actual = sorted_rows(group_similar(documents(spark, rows), STRICT_SIMILARITY))
    assert actual == brute_force_group_similar(rows)
    component_ids = {row[0]: row[2] for row in actual}
    assert [component_ids[n] for n in (3, 11, 12, 21, 23, 60)] == [
        3,
        10,
        12,
        20,
        23,
        36,
    ]


def test_finds_all_matches_in_skewed_buckets(spark, many_partitions):
    story = numbered_words(0, 120)
    passage = numbered_words(500, 600)
    rows = [(n, edited(story, n, 1 + n % 3)) for n in range(240)]
    rows += [
        (300 + n, f"{passage} {generate_text(n // 2, 14)} end{n}") for n in range(120)
    ]
    rows += [(500 + n, "the same in every row") for n in range(150)]
    expected = brute_force_group_similar(rows)
    assert {1, 2, 150} < {size for *_, size in expected}
    assert (
        sorted_rows(
            group_similar(documents(spark, rows), STRICT_SIMILARITY, tile_shingles=8000)
        )
        == expected
    )


def test_large_component_is_compared_only_with_other_components_in_its_buckets(spark):
    nodes = [(b"%d" % n, b"large" if n < 400 else b"%d" % n) for n in range(403)]
    rows = [
        (bucket, 403, node, 44, component)
        for node, component in nodes
        for bucket in range(5)
    ]
    members_df = create_dataframe(
        spark,
        rows,
        "bucket LONG, crowd LONG, node BINARY, n_shingles LONG, component BINARY",
    )
    assignments = minhash.assign_tiles(members_df, tile_shingles=6000).collect()
    hosts_per_tile = Counter(row.tile for row in assignments if row.is_host)
    replicas_per_node = Counter(
        bytes(row.node) for row in assignments if not row.is_host
    )
    assert (
        hosts_per_tile.total() == 403
        and len(hosts_per_tile) == 21
        and max(hosts_per_tile.values()) < 40
    )
    assert replicas_per_node == {b"400": 20, b"401": 20, b"402": 20}


def test_dedup_keeps_one_row_per_group_and_preserves_schema(spark):
    text = numbered_words(0, 60)
    docs_df = documents(
        spark, [(3, text), (3, text), (4, f"{text} more"), (5, None), (6, "")]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted_rows(deduped_df, "doc_id") == [(3,), (5,), (6,)]


def test_handles_empty_input_and_null_text_and_rejects_invalid_config(spark):
    assert group_similar(documents(spark, [])).collect() == []
    assert sorted_rows(group_similar(documents(spark, [(1, None)]))) == [
        (1, 0, 1, True, 1)
    ]
    with pytest.raises(UsageError):
        SimilarityConfig(min_percent=0)
