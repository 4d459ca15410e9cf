import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundamill.operators import keyed, responses
from fundamill.sources.schemas import SCHEMAS
from tests.builders import at
from tests.helpers import create_dataframe, sorted_rows

SCHEMA = "key INT, time INT, value STRING"


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark):
    df = create_dataframe(
        spark, [(1, 2, "b"), (1, 1, None), (1, 3, None), (None, 1, "n")] * 2, SCHEMA
    )
    assert sorted_rows(keyed.first_per_key(df, ["key"], ["time"])) == [
        (None, 1, "n"),
        (1, 1, None),
    ]
    assert sorted_rows(keyed.last_per_key(df, ["key"], ["time"])) == [
        (None, 1, "n"),
        (1, 3, None),
    ]


def test_upsert_merges_by_key_and_is_idempotent(spark):
    target_df = create_dataframe(spark, [(6, 1, "kept"), (7, 1, "old")], SCHEMA)
    updates_df = create_dataframe(spark, [(7, 2, None), (8, 2, "new")], SCHEMA)
    merged_df = keyed.upsert(target_df, updates_df, ["key"])
    assert sorted_rows(merged_df) == [(6, 1, "kept"), (7, 2, None), (8, 2, "new")]
    assert sorted_rows(keyed.upsert(merged_df, updates_df, ["key"])) == sorted_rows(
        merged_df
    )


def test_update_sets_only_given_columns_for_existing_keys(spark):
    target_df = create_dataframe(spark, [(6, 1, "a"), (7, 1, "b"), (8, 1, "c")], SCHEMA)
    updates_df = create_dataframe(
        spark, [(6, None), (7, "new"), (99, "stray")], "key INT, value STRING"
    )
    result_df = keyed.update_by_key(target_df, updates_df, ["key"])
    assert sorted_rows(result_df) == [(6, 1, None), (7, 1, "new"), (8, 1, "c")]


def test_bloom_filter_has_no_false_negatives_when_over_capacity(spark, monkeypatch):
    def collect_matched_ids() -> set:
        matched_df = keyed.bloom_semi_join(
            spark.range(20_000), spark.range(0, 20_000, 20)
        )
        return {row.id for row in matched_df.collect()}

    assert collect_matched_ids() == set(range(0, 20_000, 20))
    monkeypatch.setattr(keyed, "_FILTER_WORDS", 64)
    assert collect_matched_ids() > set(range(0, 20_000, 20))


def test_bloom_semi_and_anti_joins_are_complementary(spark, monkeypatch):
    monkeypatch.setattr(keyed, "_FILTER_WORDS", 2)
    df = create_dataframe(
        spark, [(key,) for key in [None, None, *range(200)]], "key INT"
    )
    keys_df = df.filter("key IS NULL OR key < 30")
    matched_df = keyed.bloom_semi_join(df, keys_df)
    unmatched_df = keyed.bloom_anti_join(df, keys_df)
    assert sorted_rows(matched_df.union(unmatched_df)) == sorted_rows(df)
    assert min(key for (key,) in sorted_rows(unmatched_df)) >= 30


def test_selects_latest_responses_without_shuffling_or_sorting_bodies(
    spark, many_partitions
):
    rows = [(i, f"url {i % 10}", 200, "page", at(i)) for i in range(100)]
    log_df = create_dataframe(spark, rows, SCHEMAS["responses"])
    urls_df = create_dataframe(spark, [("url 3",)], "url STRING")
    candidates_df = responses.latest_response_candidates(log_df, urls_df)
    explain = spark._jvm.PythonSQLUtils.explainString
    plan = explain(candidates_df._jdf.queryExecution(), "formatted")
    sort_and_exchange_nodes = re.findall(r"\) \w*(?:Sort|Exchange)\w*\nInput .*", plan)
    assert sort_and_exchange_nodes and not any(
        "body" in node for node in sort_and_exchange_nodes
    )
    assert sorted_rows(candidates_df, "response_id") == [(93,)]
    assert sorted_rows(responses.get_latest_pages(log_df.union(log_df), urls_df)) == [
        rows[93]
    ]


@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 5000)))
def test_covering_ranges_cover_all_keys_within_max_ranges(keys):
    ranges = keyed.covering_ranges([(key, key) for key in keys])
    assert len(ranges) <= keyed.MAX_RANGES and {
        bound for bounds in ranges for bound in bounds
    } <= set(keys)
    assert all(sum(low <= key <= high for low, high in ranges) == 1 for key in keys)


def test_covering_ranges_exclude_widest_gaps(monkeypatch):
    monkeypatch.setattr(keyed, "MAX_RANGES", 3)
    ranges = [
        (10**15, 10**15),
        (0, 900),
        (5, 6),
        (1000, 1000),
        (3000, 3001),
        (3010, 3020),
    ]
    assert keyed.covering_ranges(ranges) == [[0, 1000], [3000, 3020], [10**15, 10**15]]


@pytest.mark.parametrize("max_keys", [10, 10_000], ids=["estimated", "listed"])
def test_blocks_are_balanced_range_partitions_reused_by_group_by(
    spark, monkeypatch, max_keys
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", max_keys)
    ids = [-(2**63), *(i**3 for i in range(1598)), 2**63 - 1]
    keys_df = create_dataframe(spark, zip(ids), "id BIGINT")
    blocks_df = keyed.KeySet.of(keys_df).in_blocks(keys_df.union(keys_df))
    grouped_df = blocks_df.groupBy(keyed.KEY_BLOCK, "id").count()
    assert (
        grouped_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    actual = sorted_rows(grouped_df.select("id", "count", F.spark_partition_id()))
    assert [row[:2] for row in actual] == [(key, 2) for key in ids]
    partitions = [partition for *_, partition in actual]
    assert partitions == sorted(partitions) and all(
        abs(partitions.count(partition) - 200) <= 2 for partition in range(8)
    )


@pytest.mark.parametrize("most_broadcast", [10, 100_000])
def test_block_count_scales_beyond_shuffle_partitions_for_large_key_sets(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", most_broadcast)
    keys_df = spark.range(60_000)
    block_sizes_df = (
        keyed.KeySet.of(keys_df)
        .in_blocks(keys_df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    sizes = [size for _, size in block_sizes_df.collect()]
    assert sum(sizes) == 60_000 and max(sizes) < 2100
