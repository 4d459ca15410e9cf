import numpy as np
import pytest
from pyspark.sql import functions as F

from fundamill.llm import bloom

N_VALUES = 1_000_000


def hashes(spark, start: int, end: int):
    return spark.range(start, end, numPartitions=3).select(
        F.xxhash64("id").alias("hash")
    )


def bloom_hit_rate(bloom_filter: bloom.BloomFilter, df) -> float:
    return bloom_filter.may_hold(df.toArrow()[0].to_numpy()).mean()


@pytest.mark.parametrize("shard_hashes", [2**22, 10_000])
def test_filter_size_scales_with_duplicates_not_total_rows(
    spark, monkeypatch, shard_hashes
):
    monkeypatch.setattr(bloom, "_SHARD_HASHES", shard_hashes)
    duplicates_df = hashes(spark, 0, 10_000)
    unique_df = hashes(spark, 10_000, N_VALUES)
    hot_key_df = spark.range(500_000).select(F.xxhash64(F.lit(7).cast("long")))
    input_df = hashes(spark, 0, N_VALUES).union(duplicates_df).union(hot_key_df)
    bloom_filter = bloom.build_duplicate_filter(
        input_df, N_VALUES, max_bytes=N_VALUES // 16
    )
    assert (
        bloom_hit_rate(bloom_filter, duplicates_df) == 1
        and bloom_hit_rate(bloom_filter, unique_df) < 0.01
    )


@pytest.mark.parametrize(
    ("expected", "max_bytes"), [(0, 1 << 20), (50_000, 1), (50_000, 100)]
)
def test_no_false_negatives_with_wrong_estimate_or_small_size_limit(
    spark, expected, max_bytes
):
    duplicates_df = hashes(spark, 0, 5000)
    bloom_filter = bloom.build_duplicate_filter(
        hashes(spark, 0, 50_000).union(duplicates_df), expected, max_bytes
    )
    assert (
        bloom_hit_rate(bloom_filter, duplicates_df) == 1
        and len(bloom_filter.shards.value[0]) <= max_bytes
    )


def test_membership_filter_handles_int64_boundary_values(spark):
    boundary_values = [-(2**63), -1, 0, 2**63 - 1]
    members_df = hashes(spark, 0, 20_000).union(
        spark.createDataFrame(zip(boundary_values), "hash LONG")
    )
    bloom_filter = bloom.build_membership_filter(members_df, 20_000)
    assert bloom_hit_rate(bloom_filter, members_df) == 1
    assert bloom_hit_rate(bloom_filter, hashes(spark, 20_000, 60_000)) < 0.01
    assert (
        not bloom.build_membership_filter(members_df.limit(0), 0)
        .may_hold(np.array(boundary_values))
        .any()
    )
