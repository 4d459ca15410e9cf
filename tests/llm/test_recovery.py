"""Test that recomputing shuffle files after executor loss does not change the results."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from fundamill.llm.minhash import group_similar
from fundamill.llm.ranked_search import PartitionConfig, rank_documents
from fundamill.sources import folders
from tests.helpers import create_dataframe
from tests.llm.corpus import documents, generate_text

TEXTS = [
    (number, f"{generate_text(number % 10, 300)} tail{number}") for number in range(30)
]


def collect_with_shuffle_loss(df: DataFrame) -> list:
    """Collect the rows, asserting that they are unchanged after all their shuffle output is lost."""
    tracker = df.sparkSession._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    new_shuffle_id = df.sparkSession.sparkContext._jsc.sc().newShuffleId
    first_shuffle_id = new_shuffle_id()
    original_rows = df.collect()
    for shuffle_id in filter(
        tracker.containsShuffle, range(first_shuffle_id, new_shuffle_id())
    ):
        tracker.unregisterAllMapAndMergeOutput(shuffle_id)
    assert sorted(map(repr, df.collect())) == sorted(map(repr, original_rows))
    return original_rows


@pytest.fixture(autouse=True)
def loss_in_every_written_step():
    write_folder = folders.write_folder

    def check_and_write(df: DataFrame, *args, **kwargs) -> DataFrame:
        collect_with_shuffle_loss(df)
        return write_folder(df, *args, **kwargs)

    with patch.object(folders, "write_folder", check_and_write):
        yield


def test_near_duplicate_groups_are_unchanged_after_shuffle_loss(spark):
    actual = collect_with_shuffle_loss(group_similar(documents(spark, TEXTS)))
    assert {row.doc_id: row.component_id for row in actual} == {
        n: n % 10 for n in range(30)
    }


def test_search_ranking_is_unchanged_after_shuffle_loss(spark):
    items_df = create_dataframe(spark, TEXTS[:5], "item_id BIGINT, text STRING")
    ranked_df = rank_documents(
        documents(spark, TEXTS),
        items_df,
        3,
        layout=PartitionConfig((0.05, 0.2), 2, 9000),
    )
    actual = {
        (row.item_id, row.rank): row.doc_id
        for row in collect_with_shuffle_loss(ranked_df)
    }
    assert actual == {(n % 10, n // 10 + 1): n for n in range(30) if n % 10 < 5}
