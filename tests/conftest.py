import os
from pathlib import Path

import pytest
from hypothesis import settings

from fundamill.session import build_session
from tests.helpers import Inputs, simulate_large_data

# Disable Hypothesis deadlines: examples share the machine with Spark, so timings are unreliable.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")

# The suite runs thousands of tiny jobs, dominated by compilation and local checksum file overhead.
FAST_STARTUP_CONFIG = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            **FAST_STARTUP_CONFIG,
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A time zone with DST exposes any logic that depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def inputs(spark, tmp_path) -> Inputs:
    """Provide an empty input directory for test tables and a sibling output directory."""
    return Inputs(spark, tmp_path)


@pytest.fixture
def many_partitions(spark):
    with simulate_large_data(spark):
        yield
