from datetime import date
from unittest.mock import patch

from pyspark.sql import functions as F

from fundamill.operators import skew
from fundamill.plans.analytics.companies import growth_rates
from fundamill.plans.analytics.trailing import mark_ttm_years
from fundamill.plans.securities.issuers import publish_issuer_facts
from tests.builders import NOT_A_NUMBER, page, security, with_sales, year
from tests.helpers import sorted_rows


def test_ttm_years_are_detected_from_archived_page_or_zero_values(inputs):
    inputs.put(
        page_archive=[
            (1, page(NOT_A_NUMBER)),
            (2, page(with_sales("1", "2"))),
            (4, None),
        ],
        yearly_financials=[
            year(1, 2022, sales=8.0),
            year(1, 2024, sales=10.0, reserves=1.0),
            year(1, 2025, sales=11.0, reserves=1.0),
            year(2, 2024, eps=-1.0, reserves=0.0),
            year(3, 2020, dividend_payout=5.0),
            year(4, 2024, sales=0.0),
            year(5, 2024, sales=1.0, no_of_shareholders=9.0),
        ],
    )
    assert sorted_rows(inputs.run(mark_ttm_years)) == [
        (1, 2022, None, False, False, False),
        (1, 2024, "year", False, False, False),
        (1, 2025, "ttm", False, True, False),
        (2, 2024, "year", True, True, True),
        (3, 2020, None, True, True, False),
        (4, 2024, None, False, False, False),
        (5, 2024, None, False, False, False),
    ]
    financials_df = inputs.store.read("yearly_financials")
    assert inputs.written("marked_financials", *financials_df.columns) == sorted_rows(
        financials_df
    )
    rates_df = inputs.run(growth_rates, without_ttm=True)
    assert sorted_rows(rates_df, "stock_id", "year") == [
        (1, 2022),
        (1, 2024),
        (4, 2024),
        (5, 2024),
    ]


def test_each_issuer_fact_comes_from_highest_priority_security(inputs):
    isin = "XX0000000001"
    inputs.put(
        stock_base=[
            security(1, name="Acme"),
            security(2, name="ACME Ltd", isin_number=isin),
            *[security(stock_id, isin_number=isin) for stock_id in (3, 4)],
            security(5),
        ],
        page_archive=[
            (2, "", None),
            (3, "", date(2024, 1, 1)),
            (4, "", date(2024, 6, 1)),
        ],
        yearly_financials=[
            year(1, 2024, sales=1.0, roe=7.0, opm=0.0),
            year(2, 2024, sales=2.0, roe=7.0, eps=5.0),
            year(3, 2024, sales=3.0, opm=0.0, roce=1.0),
            year(4, 2024, sales=0.0, eps=0.0, roce=2.0),
            year(9, 2020, sales=4.0),
        ],
    )
    assert sorted_rows(inputs.run(publish_issuer_facts)) == [
        (1, 2024, "eps", 5, 2, 2, False),
        (1, 2024, "opm", 0, 3, 2, False),
        (1, 2024, "roce", 2, 4, 2, True),
        (1, 2024, "roe", 7, 1, 2, False),
        (1, 2024, "sales", 3, 3, 4, True),
        (9, 2020, "sales", 4, 9, 1, False),
    ]
    assert inputs.written("security_issuers") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 5),
        (9, 9),
    ]
    output_tables = {folder.name for folder in inputs.output_dir.iterdir()}
    assert output_tables == {"security_issuers", "issuer_facts"}


def test_merge_parallelism_scales_with_fact_count_for_single_issuer(inputs):
    inputs.put(
        stock_base=[security(stock_id, name="Acme") for stock_id in (1, 2)],
        page_archive=[],
        yearly_financials=[
            year(n % 2 + 1, n // 2, sales=1.0, eps=2.0) for n in range(600)
        ],
    )
    with patch.object(skew, "ROWS_PER_TASK", 40, create=True):
        merged_df = inputs.run(publish_issuer_facts)
    assert sorted_rows(merged_df.groupBy("stock_id", "n_candidates").count()) == [
        (1, 2, 600)
    ]
    assert (
        max(
            size for _, size in merged_df.groupBy(F.input_file_name()).count().collect()
        )
        <= 40
    )
