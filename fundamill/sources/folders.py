"""Hadoop file system helpers and materialization of intermediate data to shared storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from fundamill.errors import UsageError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has the `_SUCCESS` marker of a committed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def count_files(spark: SparkSession, pattern: str) -> int:
    """Recursively count the files at or under paths matching the glob `pattern`."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return sum(
        fs.getContentSummary(status.getPath()).getFileCount() for status in statuses
    )


def file_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint built from the file's modification time and size."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getModificationTime()}-{status.getLen()}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a file, overwriting any existing content."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether all tasks share the driver's local file system."""
    return spark.sparkContext.master.startswith("local")


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether tasks run as threads in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives their loss.

    On a cluster, it must be set in `spark.checkpoint.dir`. Only single-machine sessions fall back
    to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not runs_on_one_machine(spark):
        raise UsageError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fundamill-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def write_folder(
    rows: DataFrame, folder: str, file_format: str = "parquet", **options: object
) -> DataFrame:
    """Write `rows` to a new directory and return a DataFrame backed by the written files."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.save(folder, file_format, **options)
    return rows.sparkSession.read.load(folder, file_format, rows.schema)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared checkpoint directory and read them back, truncating lineage.

    The result survives executor loss, allows downstream column pruning, and gives the optimizer
    accurate size statistics. The files are deleted when the application exits.
    """
    folder = new_folder(rows.sparkSession, "work")
    materialized_df = write_folder(rows, folder)
    _remove_at_exit(rows.sparkSession, folder)
    return materialized_df


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block, e.g. one streaming micro-batch."""
    folder = new_folder(rows.sparkSession, "work")
    materialized_df = write_folder(rows, folder)
    try:
        yield materialized_df
    finally:
        _remove(rows.sparkSession, folder)


class IterationCheckpointer:
    """Checkpoints an iterative computation, keeping only the latest iteration on disk."""

    def __init__(self):
        self._folder: str | None = None

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` and delete the previous checkpoint, invalidating its DataFrame."""
        spark = rows.sparkSession
        folder = new_folder(rows.sparkSession, "work")
        materialized_df = write_folder(rows, folder)
        _remove_at_exit(spark, folder)
        if self._folder:
            _remove(spark, self._folder)
        self._folder = folder
        return materialized_df


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Materialize `rows` bucketed by `key`, so joins on that key do not shuffle them."""
    spark = rows.sparkSession
    folder = new_folder(spark, "work")
    table_name = f"work_{uuid.uuid4().hex}"
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    num_buckets = min(int(spark.conf.get(conf_key)) for conf_key in conf_keys)
    rows.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", path=folder
    )
    _remove_at_exit(spark, folder)
    # Bucketing requires a catalog table. The entry can be dropped once the DataFrame is resolved.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def _remove(spark: SparkSession, work_folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, work_folder)
    fs.delete(hadoop_path, True)


def _remove_at_exit(spark: SparkSession, work_folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, work_folder)
    fs.deleteOnExit(hadoop_path)
