import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundamill.llm import frames
from fundamill.llm.arrays import BATCH_BYTES, pack_integers, rebatch, unpack_numbers
from fundamill.llm.bloom import build_duplicate_filter
from fundamill.llm.words import replace_separators


@given(st.lists(st.integers(0, 2**63 - 1)))
def test_integer_packing_round_trips(numbers):
    assert (
        unpack_numbers(pack_integers(np.array(numbers, np.int64))).tolist() == numbers
    )


@given(st.lists(st.lists(st.integers(0, 900), max_size=8), max_size=5))
def test_rebatch_preserves_rows_and_exceeds_limit_by_at_most_one_row(sizes):
    batches = [
        pa.record_batch(
            {"text": pa.array(["x" * size for size in row_sizes], pa.string())}
        )
        for row_sizes in sizes
    ]
    actual_sizes = [
        list(map(len, batch["text"].to_pylist())) for batch in rebatch(batches, 500)
    ]
    assert sum(actual_sizes, []) == sum(sizes, [])
    assert all(sum(row_sizes[:-1]) < 500 for row_sizes in actual_sizes)


def test_replaces_separators_with_spaces_and_preserves_offsets():
    texts = pa.array(["Él dijo: «3 años»", "", "नमस्ते—ok", "☺\ufe0f \u0301a"])
    assert replace_separators(texts, keep_digits=False).to_pylist() == [
        "él dijo     años ",
        "",
        "नमस्ते ok",
        "    a",
    ]
    assert replace_separators(texts[:1], keep_digits=True).to_pylist() == [
        "él dijo   3 años "
    ]


def test_bloom_filter_finds_duplicates_across_partitions_with_few_false_positives(
    spark,
):
    df = spark.range(0, 40_000, numPartitions=4).union(
        spark.range(0, 500, numPartitions=2)
    )
    bloom_filter = build_duplicate_filter(df.select(F.xxhash64("id")), 40_500)
    candidate_ids = {
        row.id for row in df.filter(bloom_filter.suspects(F.xxhash64("id"))).collect()
    }
    assert set(range(500)) <= candidate_ids
    assert len(candidate_ids) < 500 + 0.01 * 40_000


def test_preserves_user_configured_arrow_batch_limit(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, "9m")
    frames.limit_arrow_batches(spark)
    assert spark.conf.get(config_key) == "9m"
    spark.conf.unset(config_key)
    frames.limit_arrow_batches(spark)
    assert spark.conf.get(config_key) == str(BATCH_BYTES)
