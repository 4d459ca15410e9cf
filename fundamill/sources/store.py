"""Versioned, file-based table storage for job inputs and outputs."""

import logging
import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundamill.errors import UsageError
from fundamill.operators.facts import to_long
from fundamill.operators.keyed import broadcast_keys_if_small
from fundamill.sources import folders
from fundamill.sources.schemas import FACTS, LOG_KEYS, INTERNAL_SCHEMAS, SCHEMAS

log = logging.getLogger(__name__)

# Supported input file extensions, mapped to Spark format names.
INPUT_FORMATS = {"parquet": "parquet", "jsonl": "json"}
# Directory suffix for incremental parts, and the file pointing to a text list's current version.
PART_SUFFIX = "-part"
POINTER_FILE = "CURRENT"

_VERSION_PATTERN = re.compile(rf"(\d+)(?:{PART_SUFFIX})?")

# A transformation that filters a DataFrame to a subset of securities.
RowFilter = Callable[[DataFrame], DataFrame]


class Store:
    """A table store that overlays a versioned output directory on a read-only input directory.

    Inputs are files or directories named `data_dir/NAME.parquet` or `NAME.jsonl`. Every write
    creates a new directory: `output_dir/NAME/NNNNNN` for a full snapshot, or `NNNNNN-part` for an
    incremental part. Reads merge the latest committed snapshot (or the input, if there is none)
    with the parts committed after it. A job can therefore overwrite a table it is reading, a failed
    write leaves the previous version current, and a restarted job resumes from committed output.
    The store never deletes old versions. Only one job may write to an output directory at a time.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = str(data_dir)
        self._output_dir = output_dir and str(output_dir)
        self._replaced: dict[tuple[str, ...], DataFrame] = {}

    @property
    def output_dir(self) -> str:
        """The output directory, defaulting to a new path under the shared checkpoint directory."""
        self._output_dir = self._output_dir or folders.new_folder(self.spark, "output")
        return self._output_dir

    def find_input(self, name: str) -> tuple[str, str] | None:
        """Return the path and format of the input table `name`, or None if it does not exist."""
        sources = [
            (f"{self.data_dir}/{name}.{ext}", fmt) for ext, fmt in INPUT_FORMATS.items()
        ]
        return next(
            (source for source in sources if folders.exists(self.spark, source[0])),
            None,
        )

    def written_path(self, name: str) -> str | None:
        """Return the path of the latest committed version of `name`, or None if there is none."""
        return next(iter(self._in_force(name)), None)

    def has(self, name: str) -> bool:
        """Return whether `name` exists as an output or input table."""
        return bool(self.written_path(name) or self.find_input(name))

    def n_parts(self, name: str) -> int:
        """Count the incremental parts that must be merged when reading `name`."""
        return sum(path.endswith(PART_SUFFIX) for path in self._in_force(name))

    def places(self, name: str) -> list[tuple[str, str]]:
        """Return (path, format) for a table's parts and base snapshot or input, newest first."""
        paths = self._in_force(name)
        sources = [(path, "parquet") for path in paths]
        if all(path.endswith(PART_SUFFIX) for path in paths) and (
            source := self.find_input(name)
        ):
            sources.append(source)
        if not sources:
            raise UsageError(f"There is no table {name} in {self.data_dir}.")
        return sources

    def load(self, name: str, path: str, file_format: str = "parquet") -> DataFrame:
        """Load one path from `places`, projected to the table's declared schema if it has one."""
        schema = SCHEMAS.get(name) or INTERNAL_SCHEMAS.get(name)
        df = self.spark.read.load(path, file_format, schema, mode="FAILFAST")
        expected_cols = StructType.fromDDL(schema).names if schema else df.columns
        return df if df.columns == expected_cols else df.select(*expected_cols)

    def read_input(self, name: str, pick: RowFilter = lambda rows: rows) -> DataFrame:
        """Read an input table. The long fact table is derived by unpivoting the wide table."""
        if name == FACTS:
            return to_long(self.read("yearly_financials", pick=pick))
        if source := self.find_input(name):
            return pick(self.load(name, *source))
        raise UsageError(f"There is no table {name} in {self.data_dir}.")

    def read(
        self, name: str, written_only: bool = False, pick: RowFilter = lambda rows: rows
    ) -> DataFrame:
        """Read a table's current state, or only the rows written by jobs if `written_only` is set.

        The `pick` filter is applied at each scan, so only matching rows are merged and unpivoted.
        """
        if name in LOG_KEYS:
            layers = [pick(self.load(name, *source)) for source in self.places(name)]
            return reduce(DataFrame.union, layers)
        paths = self._in_force(name)
        parts = {
            path: self.load(name, path) for path in paths if path.endswith(PART_SUFFIX)
        }

        def drop_superseded(rows: DataFrame) -> DataFrame:
            rows = pick(rows)
            return (
                rows.join(self._securities_in(parts), "stock_id", "left_anti")
                if parts
                else rows
            )

        layers = (
            [_latest_rows_per_security(list(map(pick, parts.values())))]
            if parts
            else []
        )
        has_input = (
            self.has("yearly_financials") if name == FACTS else self.find_input(name)
        )
        if len(paths) > len(parts):
            layers.append(drop_superseded(self.load(name, paths[-1])))
        elif not parts or (has_input and not written_only):
            layers.append(self.read_input(name, drop_superseded))
        return reduce(DataFrame.unionByName, layers)

    def empty(self, name: str) -> DataFrame:
        """Return an empty DataFrame with the schema of the internal table `name`."""
        return (
            self.spark.range(0).to(StructType.fromDDL(INTERNAL_SCHEMAS[name])).limit(0)
        )

    def write(self, name: str, rows: DataFrame, part: bool = False) -> DataFrame:
        """Overwrite table `name` with `rows` and return a DataFrame backed by the written files.

        With `part`, the write is incremental and avoids a full rewrite. In append-only tables the
        rows are appended. In other tables they replace all existing rows with the same `stock_id`.
        """
        return folders.write_folder(rows, self._next_path(name) + PART_SUFFIX * part)

    def write_lines(self, name: str, lines: DataFrame) -> DataFrame:
        """Overwrite the text list `name` with a single-column DataFrame and read its lines back.

        After the write commits, the pointer file `output_dir/NAME/CURRENT` is set to the new
        version's directory name, so external consumers can locate the list from a stable path.
        """
        path = self._next_path(name)
        folders.write_folder(lines.toDF("line"), path, "text")
        list_dir, _, version = path.rpartition("/")
        folders.write_text(self.spark, f"{list_dir}/{POINTER_FILE}", f"{version}\n")
        return self.read_lines(name)

    def read_lines(self, name: str) -> DataFrame:
        """Read the latest published version of the text list `name` into a `line` column."""
        list_dir = f"{self.output_dir}/{name}"
        if not folders.exists(self.spark, f"{list_dir}/{POINTER_FILE}"):
            raise UsageError(f"There is no list {name} in {self.output_dir}.")
        version = folders.read_text(self.spark, f"{list_dir}/{POINTER_FILE}").strip()
        # Pointer updates are not atomic: the file is briefly empty while it is being written.
        path = f"{list_dir}/{version}" if version else self.written_path(name)
        return self.spark.read.text(path).toDF("line")

    def report(self, name: str, **metrics: int | float | None) -> None:
        """Log run metrics and write them to the single-row table `name`."""
        log.info("%s: %s", name, metrics)
        columns = [
            F.lit(value)
            .cast("bigint" if isinstance(value, int) else "double")
            .alias(metric)
            for metric, value in metrics.items()
        ]
        self.write(name, self.spark.range(1, numPartitions=1).select(*columns))

    def _securities_in(self, parts: dict[str, DataFrame]) -> DataFrame:
        """Return the distinct `stock_id` values in `parts`, broadcast if small enough.

        Parts are immutable, so the result is cached.
        """
        if (paths := tuple(parts)) not in self._replaced:
            ids = reduce(DataFrame.union, parts.values()).select("stock_id")
            self._replaced[paths] = broadcast_keys_if_small(
                folders.materialize(ids.distinct())
            )
        return self._replaced[paths]

    def _versions(self, name: str) -> dict[int, str]:
        table_dir = f"{self._output_dir}/{name}"
        entries = folders.entries(self.spark, table_dir) if self._output_dir else []
        matches = filter(None, map(_VERSION_PATTERN.fullmatch, entries))
        return {int(match[1]): f"{table_dir}/{match[0]}" for match in matches}

    def _in_force(self, name: str) -> list[str]:
        """Return committed version paths, newest first, through the latest full snapshot."""
        paths = []
        for _, path in sorted(self._versions(name).items(), reverse=True):
            if folders.is_complete(self.spark, path):
                paths.append(path)
                if not path.endswith(PART_SUFFIX):
                    break
        return paths

    def _next_path(self, name: str) -> str:
        path = (
            f"{self.output_dir}/{name}/{max(self._versions(name), default=0) + 1:06d}"
        )
        log.info("writing %s", path)
        return path


def _latest_rows_per_security(parts: list[DataFrame]) -> DataFrame:
    """Return each `stock_id`'s rows from its latest part. `parts` must be ordered newest first."""
    if len(parts) == 1:
        return parts[0]
    ranked_parts = [
        part.withColumn("_age", F.lit(rank)) for rank, part in enumerate(parts)
    ]
    is_newest = F.col("_age") == F.min("_age").over(Window.partitionBy("stock_id"))
    flagged = reduce(DataFrame.union, ranked_parts).withColumn("_is_newest", is_newest)
    return flagged.filter("_is_newest").drop("_age", "_is_newest")
