from functools import partial

from fundamill.operators.keyed import last_per_key
from fundamill.streaming.sinks import UpsertTable
from tests.helpers import create_dataframe, sorted_rows

SCHEMA = "key INT, batch INT"


def test_compaction_preserves_rows_and_limits_directories_read(spark, inputs):
    merge = partial(last_per_key, keys=["key"], order=["batch"])
    table = UpsertTable(inputs.store, "table", SCHEMA, merge, compact_every=3)
    assert sorted_rows(table.read()) == []
    expected = {}
    for batch_id in range(8):
        updates = {batch_id % 3: batch_id, 10 + batch_id: batch_id}
        table.upsert(create_dataframe(spark, updates.items(), SCHEMA), batch_id)
        assert sorted_rows(table.read(before=batch_id)) == sorted(expected.items())
        expected |= updates
        assert sorted_rows(table.compacted()) == sorted(expected.items())
        assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 3


def test_merge_partitions_scale_with_file_count_and_drop_after_compaction(
    spark, inputs
):
    n_cores = spark.sparkContext.defaultParallelism
    merge = partial(last_per_key, keys=["key"], order=["batch"])
    table = UpsertTable(
        inputs.store, "table", SCHEMA, merge, compact_every=2, merge_by=("key",)
    )
    assert sorted_rows(table.read()) == []
    for batch_id in range(3):
        rows = [(key, batch_id) for key in (None, *range(50 * n_cores))]
        table.upsert(
            create_dataframe(spark, rows, SCHEMA).repartition(n_cores, "key"), batch_id
        )
    assert table.read().rdd.getNumPartitions() == 3 * n_cores
    assert sorted_rows(table.read()) == sorted_rows(table.compacted()) == rows
    assert table.read().rdd.getNumPartitions() == n_cores


def test_upsert_is_idempotent_and_partial_writes_are_ignored(spark, inputs):
    table = UpsertTable(inputs.store, "table", SCHEMA, compact_every=2)
    for batch_id in (0, 0, 1, 1, 2, 2, 3):
        table.upsert(create_dataframe(spark, [(1, batch_id)], SCHEMA), batch_id)
    uncommitted_dir = inputs.output_dir / "table" / "000000000004-changes-stopped"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("made-up debris")
    assert sorted_rows(table.compacted()) == [(1, 0), (1, 1), (1, 2), (1, 3)]
    assert not list((inputs.output_dir / "table").glob("*whole*"))


def test_key_lookup_reads_only_matching_bucket(spark, inputs):
    table = UpsertTable(inputs.store, "table", SCHEMA, bucket_by=("key",))
    for batch_id in range(2):
        table.upsert(
            create_dataframe(spark, [(key, batch_id) for key in range(200)], SCHEMA),
            batch_id,
        )
    matched_df = table.read(keys=create_dataframe(spark, [(7,)], "key INT"))
    assert sorted_rows(matched_df) == [(7, 0), (7, 1)]
    assert len(matched_df.inputFiles()) == 2 < len(table.read().inputFiles()) / 10
