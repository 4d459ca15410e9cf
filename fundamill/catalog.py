"""Discovery of jobs and their accompanying SQL files."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from fundamill import plans, streaming

_JOB_PARAMETERS = ["spark", "data_dir", "output_dir"]
_INCLUDE = re.compile(r"\{\{ (\w+) \}\}")


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all functions in `plans` and `streaming` taking (spark, data_dir, output_dir, ...)."""
    modules = [
        import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:3] == _JOB_PARAMETERS
    }


def is_table_only_job(job: Callable[..., DataFrame]) -> bool:
    """Check whether a job requires only a Spark session and a data directory."""
    extra_parameters = list(inspect.signature(job).parameters.values())[2:]
    return all(
        parameter.default is not parameter.empty for parameter in extra_parameters
    )


def sql_files() -> dict[str, Path]:
    """Return the package's SQL files by name, both complete queries and shared fragments."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_duckdb_sql(name: str) -> str:
    """Load `NAME.sql`, recursively replacing each `{{ other }}` with the text of `other.sql`."""
    files = sql_files()

    def expand(file_name: str) -> str:
        return _INCLUDE.sub(
            lambda match: expand(match[1]), files[file_name].read_text("utf-8")
        )

    return expand(name)
