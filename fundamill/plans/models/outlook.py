"""Forecast next year's sales and the probability of a loss.

A row's features use only that year and earlier ones, and each model is trained only on outcomes
known before its target year, so the reported metrics are free of look-ahead bias.
"""

import math
import sys
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.functions.columns import clamp, null_if_zero, safe_divide
from fundamill.operators.facts import YEAR_KEY
from fundamill.operators.skew import with_group_aggregates
from fundamill.plans.analytics.companies import year_window, value_at_year_offset
from fundamill.plans.tables import read_financials
from fundamill.settings import AS_OF
from fundamill.sources.folders import materialize
from fundamill.sources.store import Store

# A change in sales of roughly this many orders of magnitude or more is treated as a unit change.
_MIN_UNIT_SHIFT = 2
# Log-growth residuals above this are penalised linearly rather than quadratically (Huber, 1964).
_HUBER_DELTA = 0.15
_IRLS_ITERATIONS = 3
# Shrink short histories towards the market by adding this many years of average growth.
_PRIOR_YEARS = 2


def _assemble_features(*values: Column) -> Column:
    return array_to_vector(
        F.array(*[F.coalesce(value, F.lit(0.0)) for value in values])
    )


def _unit_shift(log_growth: Column) -> Column:
    """Return the log growth attributed to a unit change: the log of a power of ten, or 0."""
    exponent = F.round(log_growth / math.log(10))
    return F.when(
        F.abs(exponent) >= _MIN_UNIT_SHIFT, exponent * math.log(10)
    ).otherwise(0.0)


def _growth_examples(financials: DataFrame) -> DataFrame:
    """Build excess-growth features and a next-year growth label for each company-year with sales.

    Growth is adjusted for unit changes, without dropping the affected rows. `usual_units` is the
    company's median unit scale to date.
    """
    log_sales = F.log("sales")
    growth = log_sales - value_at_year_offset(log_sales, -1)
    next_growth = F.log("next_sales") - log_sales
    history = (
        financials.filter(F.col("sales") > 0)
        .select(
            *YEAR_KEY,
            "sales",
            value_at_year_offset(F.col("sales"), 1).alias("next_sales"),
            (growth - _unit_shift(growth)).alias("growth"),
            _unit_shift(log_sales - F.lag(log_sales).over(year_window())).alias("slip"),
        )
        .withColumn("units", F.sum("slip").over(year_window()))
        .withColumn(
            "usual_units", F.percentile_approx("units", 0.5).over(year_window())
        )
    )
    excess = F.col("growth") - F.col("market")
    smoothed_excess = F.sum(excess).over(year_window()) / (
        F.count(excess).over(year_window()) + _PRIOR_YEARS
    )
    return with_group_aggregates(
        history, ["year"], ["stock_id"], market=F.avg("growth")
    ).select(
        *history.columns,
        _assemble_features(smoothed_excess, excess).alias("features"),
        (next_growth - _unit_shift(next_growth)).alias("label"),
    )


def _fit_robust_regression(train_df: DataFrame) -> LinearRegressionModel:
    """Approximate Huber regression by iteratively reweighted least squares to downweight outliers."""
    regression = LinearRegression(solver="normal", regParam=1e-3, weightCol="weight")
    abs_error = F.abs(F.col("label") - F.col("prediction"))
    weight = _HUBER_DELTA / F.greatest(abs_error, F.lit(_HUBER_DELTA))
    scored = train_df.withColumn("prediction", F.lit(0.0))
    for _ in range(_IRLS_ITERATIONS):
        model = regression.fit(scored.withColumn("weight", weight).drop("prediction"))
        scored = model.transform(train_df)
    return model


def _forecast(examples: DataFrame, target_year: int) -> DataFrame:
    train_df = examples.filter(F.col("year") + 1 < target_year).dropna(subset=["label"])
    inference_df = examples.filter(F.col("year") + 1 == target_year)
    if train_df.isEmpty():
        scored = inference_df.withColumn("prediction", F.lit(0.0))
    else:
        scored = _fit_robust_regression(train_df).transform(inference_df)
    forecast = F.col("sales") * F.exp(
        F.col("usual_units") - F.col("units") + F.col("prediction")
    )
    return scored.select(
        "stock_id",
        F.lit(target_year).alias("target_year"),
        F.col("sales").alias("last_sales"),
        F.col("next_sales").alias("actual_sales"),
        clamp(forecast, sys.float_info.min, sys.float_info.max).alias("forecast_sales"),
    )


def forecast_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    without_ttm: bool = False,
) -> DataFrame:
    """Forecast each company's sales for this year, and for last year as a backtest.

    A regression estimates how much of a company's excess growth over the market persists. Reports
    the backtest's median relative error in `forecast_quality`, alongside a no-change baseline.
    `without_ttm` excludes the rows flagged by `mark_ttm_years`.
    """
    store = Store(spark, data_dir, output_dir)
    financials = read_financials(store, without_ttm).filter(F.col("year") <= as_of.year)
    examples = materialize(_growth_examples(financials))
    backtest = _forecast(examples, as_of.year - 1)

    def median_relative_error(forecast_col: str) -> Column:
        return F.percentile_approx(
            F.abs(F.col(forecast_col) / F.col("actual_sales") - 1), 0.5
        )

    metrics = backtest.agg(
        F.count("actual_sales").alias("n_tested"),
        median_relative_error("forecast_sales").alias("median_error"),
        median_relative_error("last_sales").alias("baseline_median_error"),
    )
    store.report("forecast_quality", **metrics.first().asDict())
    return backtest.unionByName(_forecast(examples, as_of.year))


def _loss_examples(financials: DataFrame) -> DataFrame:
    """Build margin and interest features and a next-year loss label per company-year with sales."""

    def ratio_to_sales(metric: str, limit: float) -> Column:
        return clamp(safe_divide(F.col(metric), F.col("sales")), -limit, limit)

    margin = F.coalesce(
        ratio_to_sales("net_profit", 0.3), ratio_to_sales("profit_before_tax", 0.3)
    )
    features = _assemble_features(
        margin,
        F.avg(margin).over(year_window()),
        ratio_to_sales("operating_profit", 0.5),
        ratio_to_sales("interest", 0.5),
    )
    is_loss_next_year = null_if_zero(value_at_year_offset(F.col("net_profit"), 1)) < 0
    return financials.select(
        *YEAR_KEY,
        "sales",
        features.alias("features"),
        is_loss_next_year.cast("double").alias("label"),
    ).filter(F.col("sales") > 0)


def predict_loss_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Predict each company's probability of a loss in the last full year, using only earlier data.

    The model is a logistic regression. Reports the area under the ROC curve against the actual
    results in `loss_model_quality`. Advance `as_of` by one year to score the current year.
    """
    store = Store(spark, data_dir, output_dir)
    target_year = as_of.year - 1
    examples = materialize(
        _loss_examples(read_financials(store).filter(F.col("year") <= target_year))
    )
    train_df = examples.filter(F.col("year") + 1 < target_year).dropna(subset=["label"])
    inference_df = examples.filter(F.col("year") + 1 == target_year)
    if train_df.isEmpty():
        scored = inference_df.withColumn("loss_probability", F.lit(0.5))
    else:
        scored = LogisticRegression(regParam=1e-3).fit(train_df).transform(inference_df)
        scored = scored.withColumn(
            "loss_probability", vector_to_array("probability")[1]
        )

    test_df = scored.dropna(subset=["label"])
    n_tested, n_losses = test_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="loss_probability")
    store.report(
        "loss_model_quality",
        n_tested=n_tested,
        n_losses=n_losses,
        area_under_roc=evaluator.evaluate(test_df) if 0 < n_losses < n_tested else None,
    )
    return scored.select(
        "stock_id", "loss_probability", (F.col("label") == 1).alias("actual_loss")
    )
