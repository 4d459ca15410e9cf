"""Check that all jobs handle empty input tables and produce scalable query plans."""

import re
import threading
from collections import defaultdict
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from fundamill.catalog import jobs, is_table_only_job
from fundamill.sources import folders
from fundamill.sources.schemas import SCHEMAS
from tests.helpers import Inputs, simulate_large_data, settings, run_concurrently

JOBS = {name: job for name, job in jobs().items() if is_table_only_job(job)}
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "FlatMapGroups",
)
NO_EMPTY_PROPAGATION_CONFIG = {
    "spark.sql.optimizer.excludedRules": (
        "org.apache.spark.sql.catalyst.optimizer.PropagateEmptyRelation"
    )
}


def _explain_plan(df: DataFrame) -> str:
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def plans(request, spark, tmp_path_factory):
    """Run each job on empty tables and capture the plan of every DataFrame it writes or returns."""
    inputs = Inputs(spark, tmp_path_factory.mktemp("empty")).put(
        **dict.fromkeys(SCHEMAS, [])
    )
    inputs.put(endpoint_sources=[(1, "https://lists.example", "http", "text")])
    plans_by_thread = defaultdict(list)
    original_write_folder = folders.write_folder

    def explain_and_write(df: DataFrame, *args, **kwargs) -> DataFrame:
        plans_by_thread[threading.get_ident()].append(_explain_plan(df))
        return original_write_folder(df, *args, **kwargs)

    def capture_job_plans(name: str) -> str:
        result_df = JOBS[name](spark, str(inputs.data_dir))
        job_plans = [
            *plans_by_thread.pop(threading.get_ident(), []),
            _explain_plan(result_df),
        ]
        assert len(result_df.collect()) == (1 if name == "endpoint_source_yield" else 0)
        return "\n".join(job_plans)

    with (
        simulate_large_data(spark),
        settings(spark, NO_EMPTY_PROPAGATION_CONFIG),
        patch.object(folders, "write_folder", explain_and_write),
    ):
        return run_concurrently(request, capture_job_plans)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_forbidden_operators_or_unpartitioned_windows(plans, name):
    plan = plans[name].result()
    assert [node for node in FORBIDDEN_OPERATORS if node in plan] == []
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("sector_worklist", "html"),
        ("refresh_calendar", "html"),
        ("refresh_outcomes", "html"),
        ("approx_failing_urls", "body"),
        ("growth_rates", "expenses"),
    ],
)
def test_unused_columns_are_pruned(plans, name, column):
    read_schemas = re.findall(r"ReadSchema: .*", plans[name].result())
    assert read_schemas and not any(f"{column}:" in schema for schema in read_schemas)


@pytest.mark.parametrize(
    ("name", "step"),
    [
        ("replay_archive", "GreaterThan(modifiedon,2024-05-17)"),
        ("fact_history", "EqualNullSafe(status,200)"),
        ("industry_concentration", "row_number(), 3, Partial"),
        ("extract_profiles", "partial_max_by"),
    ],
)
def test_plan_pushes_down_filters_or_reduces_rows_before_shuffle(plans, name, step):
    assert step in plans[name].result()


@pytest.mark.parametrize(
    ("name", "passes"),
    [
        ("refresh_fundamentals", 2),
        ("replay_archive", 1),
        ("fact_history", 1),
        ("endpoint_inventory", 1),
        ("align_yearly_facts", 0),
    ],
)
def test_python_parser_runs_once_per_page_type(plans, name, passes):
    assert plans[name].result().count("read_pages(") == passes


@pytest.mark.parametrize(("name", "most"), [("sector_worklist", 8)])
def test_daily_jobs_do_not_exceed_max_shuffle_count(plans, name, most):
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plans[name].result(), re.MULTILINE))
        <= most
    )
