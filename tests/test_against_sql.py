"""Check that every job with a reference SQL query produces the same result as that query."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from fundamill.catalog import jobs, sql_files
from fundamill.sources.schemas import METRICS, SCHEMAS
from tests.helpers import (
    simulate_large_data,
    assert_matches_sql,
    run_sql,
    run_concurrently,
)

JOBS = jobs()
JOBS_WITH_SQL = sorted(JOBS.keys() & sql_files().keys())

NULLABLE_COLUMNS = {
    "listing_lines": ["line"],
    "stock_base": [
        "name",
        "date_of_listing",
        "isin_number",
        "sector",
        "industry",
        "about",
    ],
    "responses": ["status", "body"],
    "page_archive": ["html", "modifiedon"],
    "statement_tables": ["headers", "cell_rows"],
    "yearly_financials": METRICS,
    "endpoint_lists": ["body"],
    "endpoint_probes": ["time_taken", "failure"],
}
TABLES_ALLOWING_DUPLICATES = (
    "listing_lines",
    "responses",
    "statement_tables",
    "endpoint_lists",
    "endpoint_probes",
)
SKEWED_COLUMNS = {
    "responses": ["url"],
    "stock_base": ["name", "isin_number", "sector", "industry"],
    "endpoint_probes": ["endpoint"],
}


@pytest.fixture(scope="module")
def roughened(samples, tmp_path_factory):
    """Add skew, nulls and duplicates to the smallest sample, then shuffle and split it into files."""
    data_dir = tmp_path_factory.mktemp("roughened")
    rng = np.random.default_rng(7)

    def inject_value(table: pa.Table, column: str, fraction: float, value) -> pa.Table:
        mask = rng.random(len(table)) < fraction
        values = pc.if_else(mask, pa.scalar(value, table[column].type), table[column])
        return table.set_column(table.schema.get_field_index(column), column, values)

    for name in SCHEMAS:
        # Rows sharing a key must remain exact duplicates, so modify them before duplicating.
        table = run_sql(
            f"SELECT DISTINCT * FROM {name} ORDER BY ALL", samples / "sf0.001"
        )
        for column in SKEWED_COLUMNS.get(name, []):
            table = inject_value(
                table, column, 1 / 3, table[column].to_pandas().mode()[0]
            )
        for column in NULLABLE_COLUMNS.get(name, []):
            table = inject_value(table, column, 0.03, None)
        row_indices = list(range(len(table)))
        if name in TABLES_ALLOWING_DUPLICATES:
            row_indices += row_indices[::7] + row_indices[5:6] * (len(row_indices) // 2)
        (data_dir / f"{name}.parquet").mkdir()
        for i, part_indices in enumerate(
            np.array_split(rng.permutation(row_indices), 3)
        ):
            pq.write_table(
                table.take(part_indices), data_dir / f"{name}.parquet" / f"{i}.parquet"
            )
    return data_dir


def _assert_job_matches_sql(spark, data_dir, name: str) -> None:
    assert_matches_sql(JOBS[name](spark, str(data_dir)), name, data_dir)


@pytest.fixture(scope="module")
def on_samples(request, spark, samples):
    return run_concurrently(
        request, partial(_assert_job_matches_sql, spark, samples / "sf0.01")
    )


@pytest.fixture(scope="module")
def on_roughened(request, spark, roughened):
    with simulate_large_data(spark):
        return run_concurrently(
            request, partial(_assert_job_matches_sql, spark, roughened)
        )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_data(on_samples, name):
    on_samples[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_with_skew_nulls_and_duplicates(on_roughened, name):
    on_roughened[name].result()
