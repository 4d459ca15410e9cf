import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fundamill.errors import UsageError
from fundamill.sources import folders
from fundamill.sources.store import Store
from tests.builders import at
from tests.helpers import sorted_rows


def test_failed_write_preserves_previous_table_version(inputs):
    store = inputs.put(page_archive=[(1, "input")]).store
    first_df = store.write(
        "page_archive", store.read("page_archive").withColumn("html", F.lit("first"))
    )
    with pytest.raises(Exception, match="stopped by the test"):
        store.write(
            "page_archive",
            first_df.filter(F.raise_error("stopped by the test").isNull()),
        )
    assert sorted_rows(store.read("page_archive"), "html") == [("first",)]
    store.write("page_archive", first_df.withColumn("html", F.lit("second")))
    assert sorted_rows(store.read("page_archive"), "html") == [("second",)]
    assert sorted_rows(first_df, "html") == [("first",)]


def test_reads_responses_from_json_lines(inputs):
    response = {
        "response_id": 1,
        "url": "u",
        "body": "a\nb",
        "fetched_at": at(0.01).isoformat(),
    }
    (inputs.data_dir / "responses.jsonl").write_text(json.dumps(response))
    assert sorted_rows(inputs.store.read("responses")) == [
        (1, "u", None, "a\nb", at(0.01))
    ]


def test_missing_table_error_includes_table_name(inputs):
    with pytest.raises(UsageError, match="no table responses"):
        inputs.store.read("responses")


def test_intermediate_data_and_default_output_use_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = folders.materialize(spark.range(3)).inputFiles()
    assert files and all(
        file.startswith(Path(checkpoint_dir).as_uri()) for file in files
    )
    assert Store(spark, "unused").output_dir.startswith(checkpoint_dir)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(UsageError, match="spark.checkpoint.dir"):
        folders.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_intermediate_data_is_deleted_after_batch_or_next_iteration(spark):
    def files_exist(df) -> bool:
        return folders.exists(spark, df.inputFiles()[0])

    with folders.materialized(spark.range(3)) as batch_df:
        assert files_exist(batch_df)
    checkpointer = folders.IterationCheckpointer()
    first_df = checkpointer.materialize(spark.range(3))
    second_df = checkpointer.materialize(first_df.filter("id > 0"))
    assert (files_exist(batch_df), files_exist(first_df), second_df.count()) == (
        False,
        False,
        2,
    )
