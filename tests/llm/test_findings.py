import pytest
from pyspark.sql import functions as F

from fundamill.llm.findings import MAX_BROADCAST_BYTES, attach_findings
from tests.helpers import sorted_rows


@pytest.fixture
def tables(spark, many_partitions):
    docs_df = spark.range(6000, numPartitions=3).select(
        (F.col("id") % 3000).alias("document")
    )
    findings_df = spark.range(0, 4000, 10).select(
        F.col("id").alias("document"), -F.col("id")
    )
    return docs_df, findings_df.toDF("document", "finding")


@pytest.mark.parametrize("extra_bytes", [0, MAX_BROADCAST_BYTES])
def test_attach_findings_matches_left_join_and_broadcasts_only_below_threshold(
    tables, extra_bytes
):
    joined_df = attach_findings(*tables, extra_bytes)
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert ("Broadcast" in plan) == (extra_bytes == 0)
    assert sorted_rows(joined_df) == sorted_rows(
        tables[0].join(tables[1], "document", "left")
    )


def test_rows_without_findings_are_not_shuffled(tables):
    joined_df = attach_findings(*tables, MAX_BROADCAST_BYTES)
    counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count("finding")
    )
    unshuffled_counts = sorted(
        n_rows for _, n_rows, n_findings in counts_df.collect() if not n_findings
    )[-3:]
    assert sum(unshuffled_counts) > 0.97 * 5400
