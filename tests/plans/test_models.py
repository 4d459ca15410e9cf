import pandas as pd
import pyarrow.parquet as pq
import pytest

from fundamill.plans.models.outlook import forecast_sales, predict_loss_year
from fundamill.plans.models.sector import predict_missing_sector
from fundamill.sources.store import Store
from tests.builders import security, year
from tests.helpers import index_by_key, sorted_rows


@pytest.fixture(params=["sf0.01", "sf0.1"])
def run(request, spark, samples, tmp_path):
    """Provide a function that runs a model on sample data and returns predictions and metrics."""

    def run_model(job, report_table: str) -> tuple[pd.DataFrame, dict]:
        dirs = str(samples / request.param), str(tmp_path)
        result = job(spark, *dirs).toPandas()
        return result, Store(spark, *dirs).read(report_table).first().asDict()

    return run_model


def _sample_rows(samples, table: str) -> list[dict]:
    return pq.read_table(samples / "sf0.01" / f"{table}.parquet").to_pylist()


def test_sector_accuracy_on_held_out_securities(run):
    result, report = run(predict_missing_sector, "sector_model_quality")
    labels = result[result.split == "train"].label
    holdout = result[result.split == "holdout"]
    accuracy = (holdout.label == holdout.predicted_sector).mean()
    baseline = (holdout.label == labels.mode()[0]).mean()
    assert (
        result.predicted_sector.isin(labels).all()
        and result.confidence.between(0, 1).all()
    )
    assert accuracy > baseline + 0.5
    assert list(report.values()) == pytest.approx([len(holdout), accuracy, baseline])


def test_sector_model_ignores_holdout_labels_industry_and_description(
    spark, samples, inputs
):
    masked = [
        row
        | {"industry": "?", "about": "?"}
        | ({} if row["stock_id"] % 5 else {"sector": "?"})
        for row in _sample_rows(samples, "stock_base")
    ]
    inputs.put(
        stock_base=masked, yearly_financials=_sample_rows(samples, "yearly_financials")
    )
    results = predict_missing_sector(spark, str(samples / "sf0.01")), inputs.run(
        predict_missing_sector
    )
    expected, actual = (
        index_by_key(result, "stock_id", "predicted_sector") for result in results
    )
    assert actual == expected


def test_predicts_sector_for_security_without_name_or_financials(inputs):
    inputs.put(
        stock_base=[security(1, sector=" Power"), security(2, sector="")],
        yearly_financials=[],
    )
    assert sorted_rows(inputs.run(predict_missing_sector)) == [
        (1, "train", "Power", "Power", 1),
        (2, "unlabelled", None, "Power", 1),
    ]


def test_sales_forecast_beats_prior_year_baseline(run):
    result, report = run(forecast_sales, "forecast_quality")
    holdout = result[result.target_year == 2023].dropna()
    error, baseline = (
        (holdout[column] / holdout.actual_sales - 1).abs().median()
        for column in ("forecast_sales", "last_sales")
    )
    assert set(result.target_year) == {2023, 2024} and (result.forecast_sales > 0).all()
    assert error < 0.75 * baseline
    assert list(report.values()) == pytest.approx(
        [len(holdout), error, baseline], rel=0.02
    )


def test_loss_model_has_high_roc_auc(run):
    result, report = run(predict_loss_year, "loss_model_quality")
    holdout = result.dropna()
    is_loss = holdout.actual_loss.astype(bool)
    auc = (
        holdout.loss_probability.rank()[is_loss].mean() - (is_loss.sum() + 1) / 2
    ) / (~is_loss).sum()
    assert result.loss_probability.between(0, 1).all()
    assert auc > 0.9
    assert report["area_under_roc"] == pytest.approx(auc, abs=0.001)


@pytest.mark.parametrize(
    ("job", "rows", "column"),
    [
        (forecast_sales, "target_year = 2023", "forecast_sales"),
        (predict_loss_year, "true", "loss_probability"),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, samples, inputs, job, rows, column
):
    stored = _sample_rows(samples, "yearly_financials")
    overrides = {"sales": 1.0, "net_profit": -1.0}
    inputs.put(
        yearly_financials=[
            row | overrides if row["year"] > 2022 else row for row in stored
        ]
    )
    results = job(spark, str(samples / "sf0.01")), inputs.run(job)
    expected, actual = (
        index_by_key(result.where(rows), "stock_id", column) for result in results
    )
    assert actual == pytest.approx(expected, rel=1e-9)
    assert actual.keys() == {
        row["stock_id"]
        for row in stored
        if row["year"] == 2022 and (row["sales"] or 0) > 0
    }


@pytest.mark.parametrize(
    "years", [[2022], [2021, 2022]], ids=["no history", "one example"]
)
def test_models_handle_insufficient_training_data(inputs, years):
    inputs.put(
        yearly_financials=[year(1, yr, sales=5.0, net_profit=1.0) for yr in years]
    )
    assert sorted_rows(inputs.run(forecast_sales)) == [(1, 2023, 5, None, 5)]
    [(_, probability, actual)] = sorted_rows(inputs.run(predict_loss_year))
    assert 0 <= probability <= 0.5 and actual is None


def test_sector_model_uses_rare_tokens_in_large_vocabulary(inputs):
    filler = " ".join(f"w{i}" for i in range(70_000))
    names = {
        1: (filler, "Banks"),
        2: (filler, "Power"),
        3: ("Vault", "Banks"),
        4: ("Dam", "Power"),
    }
    names |= {6: ("Vault", None), 7: ("Dam", None)}
    securities = [
        security(n, name=name, sector=sector) for n, (name, sector) in names.items()
    ]
    result = inputs.put(stock_base=securities, yearly_financials=[]).run(
        predict_missing_sector
    )
    assert sorted_rows(
        result.where("stock_id > 5"), "stock_id", "predicted_sector", "confidence"
    ) == [
        (6, "Banks", pytest.approx(6 / 7)),
        (7, "Power", pytest.approx(6 / 7)),
    ]


def test_forecast_learns_steep_growth_and_ignores_unit_errors(inputs):
    def true_sales(stock_id: int, yr: int) -> float:
        return (10 + stock_id) * 3.0 ** (yr - 2015) * (1 + (stock_id * yr % 5) / 100)

    rows = [
        year(n, yr, sales=true_sales(n, yr))
        for n in range(12)
        for yr in range(2015, 2024)
    ]
    for row in rows[3], rows[-1]:
        row["sales"] *= 100
    forecasts = (
        inputs.put(yearly_financials=rows)
        .run(forecast_sales)
        .where("target_year = 2024")
    )
    assert index_by_key(forecasts, "stock_id", "forecast_sales") == pytest.approx(
        {stock_id: true_sales(stock_id, 2024) for stock_id in range(12)}, rel=0.1
    )
