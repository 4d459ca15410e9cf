from bisect import bisect_left, bisect_right

import pytest

from fundamill.catalog import load_duckdb_sql
from fundamill.plans.analytics import companies, data_quality, sectors
from tests.builders import security, year
from tests.helpers import index_by_key, sorted_rows, run_sql


def test_growth_rates_require_positive_values_at_exact_year_offsets(inputs):
    sales = {2018: 100.0, 2020: 0.0, 2021: 800.0, 2022: 1000.0, 2023: -5.0, 2025: None}
    inputs.put(
        yearly_financials=[
            year(1, fiscal_year, sales=value) for fiscal_year, value in sales.items()
        ]
    )
    rates_df = inputs.run(companies.growth_rates)
    assert index_by_key(
        rates_df.dropna(subset=["sales_growth"]), "year", "sales_growth"
    ) == {2022: 0.25}
    assert index_by_key(
        rates_df.dropna(subset=["sales_cagr_3y"]), "year", "sales_cagr_3y"
    ) == {2021: 1}
    assert sorted_rows(inputs.run(data_quality.reporting_gaps)) == [(1, 2019, 2020, 2)]


def test_accounting_checks_tolerate_rounding_and_skip_zeros(inputs):
    inputs.put(
        yearly_financials=[
            year(1, 2020, sales=10.1, expenses=4.05, operating_profit=4.05),
            year(1, 2021, sales=10.0, expenses=0.0, operating_profit=4.0),
            year(1, 2022, promoters=50.0, institutions=20.0, retail=27.99),
        ]
    )
    assert sorted_rows(inputs.run(data_quality.accounting_checks)) == [
        (1, 2022, "holdings", -2.01)
    ]


def test_missing_metric_fails_its_quality_screen_criterion(inputs):
    def build_history(
        stock_id: int, years=range(2019, 2024), **overrides
    ) -> list[dict]:
        metrics = {
            "roe": 15.0,
            "net_profit": 1.0,
            "equity_capital": 1.0,
            "reserves": 1.0,
        }
        metrics |= {"borrowings": 2.0} | overrides
        return [
            year(stock_id, fiscal_year, sales=fiscal_year - 2011.0, **metrics)
            for fiscal_year in years
        ]

    rows = (
        build_history(1)
        + build_history(2, borrowings=None)
        + build_history(3, roce=14.0)
        + build_history(9)
    )
    rows += build_history(4, years=[2018, 2019, 2020, 2021, 2023])
    inputs.put(
        stock_base=[security(stock_id) for stock_id in range(1, 5)],
        yearly_financials=rows,
    )
    screened_df = inputs.run(companies.quality_screen)
    assert index_by_key(
        screened_df, "stock_id", "good_returns", "modest_debt", "passes"
    ) == {
        1: (True, True, True),
        2: (True, False, False),
        3: (False, True, False),
    }


def test_ties_share_a_rank_and_do_not_expand_top_three(inputs):
    metrics = [(30.0, 1.0), (30.0, 0.0), (20.0, None), (20.0, 8.0), (0.0, 99.0)]
    inputs.put(
        stock_base=[security(stock_id, industry="Dyes") for stock_id in range(5)],
        yearly_financials=[
            year(stock_id, 2023, sales=sales, opm=opm)
            for stock_id, (sales, opm) in enumerate(metrics)
        ],
    )
    ranks_df = inputs.run(sectors.industry_peer_ranks)
    assert sorted_rows(
        ranks_df, "stock_id", "sales_rank", "sales_percentile", "opm_gap"
    ) == [
        (0, 1, 2 / 3, 0),
        (1, 1, 2 / 3, -1),
        (2, 3, 0, None),
        (3, 3, 0, 7),
    ]
    [(_, _, *measures)] = sorted_rows(inputs.run(sectors.industry_concentration))
    assert measures == pytest.approx([4, 0.26, 0.8, 0])


def _assert_quantiles_close(result_df, data_dir):
    exact = run_sql(
        f"""SELECT sector, year, metric, list(value ORDER BY value)
            FROM ({load_duckdb_sql("unpivot_financials")}) JOIN stock_base USING (stock_id)
            WHERE value <> 0 GROUP BY ALL""",
        data_dir,
    )
    groups = {
        tuple(key): values
        for *key, values in (row.values() for row in exact.to_pylist())
    }
    estimates = {row[:3]: row[3:] for row in sorted_rows(result_df)}
    assert estimates.keys() == groups.keys()
    for key, (count, *quantiles) in estimates.items():
        assert count == len(groups[key])
        for probability, quantile in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = bisect_left(groups[key], quantile) + 1
            max_rank = bisect_right(groups[key], quantile)
            assert min_rank <= max_rank
            assert (
                min_rank - 1 - count / 100
                <= probability * count
                <= max_rank + 1 + count / 100
            )


def test_approx_quantiles_on_sample_data(spark, samples):
    data_dir = samples / "sf0.1"
    _assert_quantiles_close(
        sectors.approx_metric_quantiles(spark, str(data_dir)), data_dir
    )


def test_approx_quantiles_on_group_larger_than_sketch(inputs, many_partitions):
    ids = range(30_000)
    inputs.put(
        stock_base=[security(stock_id) for stock_id in ids],
        yearly_financials=[
            year(stock_id, 2023, sales=float(stock_id**2 % 9973)) for stock_id in ids
        ],
    )
    _assert_quantiles_close(
        inputs.run(sectors.approx_metric_quantiles), inputs.data_dir
    )


def test_detects_unit_errors_without_flagging_adjacent_years(inputs):
    sales = {2019: 90.0, 2020: 100.0, 2021: 11_000.0, 2022: 121.0, 2023: 130.0}
    rows = [year(1, fiscal_year, sales=value) for fiscal_year, value in sales.items()]
    rows.append(year(2, 2023, sales=5.0, expenses=40.0, operating_profit=10.0))
    rows.append(year(3, 2023, sales=50.0, expenses=0.0, operating_profit=5.0))
    unit_errors_df = inputs.put(yearly_financials=rows).run(data_quality.unit_slips)
    assert sorted_rows(unit_errors_df, "stock_id", "year", "corrected_sales") == [
        (1, 2021, 110),
        (2, 2023, 50),
    ]
