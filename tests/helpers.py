"""Test helpers for building input tables and comparing results."""

import math
from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from itertools import groupby
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundamill.catalog import load_duckdb_sql
from fundamill.sources import folders
from fundamill.sources.schemas import SCHEMAS
from fundamill.sources.store import Store


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def simulate_large_data(spark: SparkSession):
    """Temporarily disable AQE partition coalescing and automatic broadcast joins."""
    return settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )


def run_concurrently(
    request: pytest.FixtureRequest, func: Callable[[str], object]
) -> dict[str, Future]:
    """Call `func` in a thread pool with the `name` of each selected test using the calling fixture.

    Scheduling overhead dominates on small tables, so this is several times faster than a serial run.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        names = dict.fromkeys(item.callspec.params["name"] for item in test_items)
        return {name: pool.submit(func, name) for name in names}


@contextmanager
def stop_at_write(table: str):
    """Interrupt the enclosed job just before it writes `table`, and fail if it never tries to."""
    original_write = Store.write

    def write_or_raise(store: Store, name: str, *args, **kwargs):
        if name == table:
            raise InterruptedError
        return original_write(store, name, *args, **kwargs)

    with patch.object(Store, "write", write_or_raise), pytest.raises(InterruptedError):
        yield


class PlanNode(NamedTuple):
    """A node of an executed physical plan, with its Spark SQL metrics."""

    name: str
    columns: list[str]
    n_files: int
    n_rows: int


def collect_plan_nodes(df: DataFrame, *names: str) -> list[PlanNode]:
    """Execute a DataFrame and return the plan nodes matching `names` (scans by default)."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    matched_nodes = []
    queue = [execution.executedPlan()]
    for node in queue:
        name, metrics, children = (
            node.nodeName().split()[0],
            node.metrics(),
            node.children(),
        )
        if name in (names or ["Scan"]):
            keys = ("numFiles", "numOutputRows")
            counts = [
                metrics.apply(key).value() if metrics.contains(key) else 0
                for key in keys
            ]
            matched_nodes.append(
                PlanNode(name, list(node.schema().fieldNames()), *counts)
            )
        if name == "AdaptiveSparkPlan":
            queue.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            queue.append(node.plan())
        queue += [children.apply(i) for i in range(children.size())]
    return matched_nodes


@contextmanager
def recorded_scans(*names: str):
    """Yield a list that accumulates the `collect_plan_nodes` results for each write in the block."""
    plan_nodes = []
    write_folder = folders.write_folder

    def record_and_write(df: DataFrame, *args, **kwargs) -> DataFrame:
        plan_nodes.extend(collect_plan_nodes(df, *names))
        return write_folder(df, *args, **kwargs)

    with patch.object(folders, "write_folder", record_and_write):
        yield plan_nodes


def arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_dataframe(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def evaluate(
    spark: SparkSession, func, values: list, data_type: str = "STRING"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_dataframe(
        spark, list(enumerate(values)), f"place INT, value {data_type}"
    )
    results = df.select("place", func(df["value"]).alias("result")).collect()
    return [row.result for row in sorted(results, key=lambda row: row.place)]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def sorted_rows(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    rows = [tuple(row) for row in table.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def index_by_key(table: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple for multiple columns. Keys must be unique."""
    rows = table.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual_table = actual.toArrow()
    assert actual_table.schema.names == expected.schema.names
    assert actual_table.schema.types == expected.schema.types
    assert actual_table.num_rows == expected.num_rows

    def to_sorted_rows(table: pa.Table) -> list[tuple]:
        return sorted(
            zip(*[column.to_pylist() for column in table.columns]), key=_sort_key
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    for row, expected_row in zip(
        to_sorted_rows(actual_table), to_sorted_rows(expected)
    ):
        assert row == expected_row or all(
            map(values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame, name: str, data_dir: Path | str) -> None:
    assert_same_table(actual, run_sql(load_duckdb_sql(name), data_dir))


class Inputs:
    """Isolated input and output directories for a single test."""

    def __init__(self, spark: SparkSession, base_dir: Path):
        self.spark = spark
        self.data_dir = base_dir / "inputs"
        self.output_dir = base_dir / "outputs"
        self.data_dir.mkdir()
        self.store = Store(spark, str(self.data_dir), str(self.output_dir))

    def put(self, **tables: list) -> "Inputs":
        """Append the rows to each named input table as one new Parquet file."""
        for name, rows in tables.items():
            table_dir = self.data_dir / f"{name}.parquet"
            table_dir.mkdir(exist_ok=True)
            part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(arrow_table(rows, SCHEMAS[name]), part_file)
        return self

    def run(self, job, **options) -> DataFrame:
        return job(self.spark, str(self.data_dir), str(self.output_dir), **options)

    def written(self, name: str, *columns: str) -> list[tuple]:
        assert self.store.written_path(name), f"{name} was not written"
        return sorted_rows(self.store.read(name), *columns)

    def written_lines(self, name: str) -> list[str]:
        """Return a text output's sorted lines, resolving CURRENT as an external reader would."""
        table_dir = self.output_dir / name
        files = (table_dir / (table_dir / "CURRENT").read_text().strip()).glob("part-*")
        return sorted(line for file in files for line in file.read_text().splitlines())


def largest_partition_share(table: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    partition_sizes = Counter(
        row[0] for row in table.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def exact_page_rank(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Compute exact PageRank by solving its linear system."""
    node_index = {node: i for i, node in enumerate(nodes)}
    n_nodes = len(node_index)
    adjacency = np.zeros((n_nodes, n_nodes))
    for source, target in edges:
        adjacency[node_index[target], node_index[source]] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(n_nodes) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(node_index, np.linalg.solve(coefficients, np.full(n_nodes, 0.15 / n_nodes)))
    )


def neighbour_recall(
    neighbours_df: DataFrame, points: dict[int, np.ndarray], k: int = 5
) -> float:
    """Validate (key, rank, neighbour, distance) rows and return recall@k against exact k-NN."""
    k = min(k, len(points) - 1)
    vectors = np.array(list(points.values()))
    rows_by_key = {
        key: list(rows)
        for key, rows in groupby(sorted_rows(neighbours_df), key=lambda row: row[0])
    }
    assert rows_by_key.keys() == points.keys()
    hits = 0
    for key, rows in rows_by_key.items():
        _, ranks, neighbours, distances = zip(*rows)
        assert ranks == tuple(range(1, k + 1))
        assert len(set(neighbours) - {key}) == k
        assert sorted(zip(distances, neighbours)) == list(zip(distances, neighbours))
        assert np.allclose(
            distances,
            [math.dist(points[key], points[neighbour]) for neighbour in neighbours],
        )
        kth_distance = np.partition(np.linalg.norm(vectors - points[key], axis=1), k)[k]
        hits += sum(distance <= kth_distance + 1e-9 for distance in distances)
    return hits / (k * len(points))
