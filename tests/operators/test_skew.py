from collections import Counter

import pytest
from pyspark.sql import functions as F

from fundamill.operators.skew import salted_join, with_group_aggregates
from tests.helpers import (
    index_by_key,
    create_dataframe,
    largest_partition_share,
    sorted_rows,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

ROWS = [(i, ["hot", None, f"rare {i % 200}"][i % 3]) for i in range(3000)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(spark, how):
    skewed_df = create_dataframe(spark, ROWS, "id INT, key STRING")
    labels = [("hot", 1), ("hot", 2), ("rare 5", 3), ("unused", 4), (None, 5)]
    lookup_df = create_dataframe(spark, labels, "key STRING, label INT")
    salted_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], how)
    unsalted_df = skewed_df.join(lookup_df, "key", how)
    assert sorted_rows(salted_df, *unsalted_df.columns) == sorted_rows(unsalted_df)
    assert (
        largest_partition_share(salted_df) < 0.3 < largest_partition_share(unsalted_df)
    )


def test_group_aggregates_are_added_to_every_row_without_skew(spark):
    result_df = with_group_aggregates(
        create_dataframe(spark, ROWS, "id INT, key STRING"),
        ["key"],
        ["id"],
        n=F.count("*"),
    )
    sizes = Counter(key for _, key in ROWS)
    assert index_by_key(result_df, "id", "n") == {
        row_id: sizes[key] for row_id, key in ROWS
    }
    assert largest_partition_share(result_df) < 0.25
