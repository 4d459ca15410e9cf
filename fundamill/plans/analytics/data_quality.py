"""Data quality checks on the stored financials. A stored 0 may be a true zero or a missing value."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.functions.columns import null_if_zero, positive_or_null
from fundamill.operators.facts import FACT_KEY, YEAR_KEY
from fundamill.operators.ordered import exact_median
from fundamill.operators.skew import salted_join
from fundamill.plans.analytics.companies import year_window, value_at_year_offset
from fundamill.plans.analytics.sectors import classified_financials
from fundamill.plans.tables import read_financials
from fundamill.sources.folders import materialize
from fundamill.sources.schemas import METRICS
from fundamill.sources.store import Store

# Maps each rule to its (terms to add, terms to subtract). The result should be zero.
ACCOUNTING_RULES = {
    "operating": (["sales"], ["expenses", "operating_profit"]),
    "balance": (["total_assets"], ["total_liabilities"]),
    "assets": (["fixed_assets", "other_assets"], ["total_assets"]),
    "liabilities": (
        ["equity_capital", "reserves", "borrowings", "other_liabilities"],
        ["total_liabilities"],
    ),
    "cash": (
        ["operating_cash_flow", "investing_cash_flow", "financing_cash_flow"],
        ["net_cash_flow"],
    ),
    "holdings": (["promoters", "institutions", "retail"], [100]),
}
# Source pages round their values, which can cause differences up to this size.
ROUNDING_TOLERANCE = 2

# Outlier detection settings: the ratios to check, the minimum sample size per sector, and the
# threshold in median absolute deviations from the median.
OUTLIER_METRICS = ["opm", "roce", "debtor_days"]
MIN_VALUES = 5
MAX_DEVIATIONS = 5

# Amounts within this factor of each other are assumed to use the same unit.
SIMILAR_SIZE = 2


def metric_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each metric per year: null, zero and nonzero counts, and nonzero min, max and mean."""
    value = F.col("value")
    return (
        read_financials(Store(spark, data_dir, output_dir))
        .unpivot("year", METRICS, "metric", "value")
        .groupBy("year", "metric")
        .agg(
            F.count_if(value.isNull()).alias("n_null"),
            F.count_if(value == 0).alias("n_zero"),
            F.count(null_if_zero(value)).alias("n_filled"),
            F.min(null_if_zero(value)).alias("min_value"),
            F.max(null_if_zero(value)).alias("max_value"),
            F.avg(null_if_zero(value)).alias("mean_value"),
        )
    )


def accounting_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find company-years that don't reconcile. A rule is skipped if any term is null or 0."""

    def to_column(term: str | int) -> Column:
        return null_if_zero(F.col(term)) if isinstance(term, str) else F.lit(term)

    def compute_difference(added: list, subtracted: list) -> Column:
        return F.round(
            sum([*map(to_column, added), *[-to_column(term) for term in subtracted]]), 2
        )

    differences = [
        compute_difference(*terms).alias(rule)
        for rule, terms in ACCOUNTING_RULES.items()
    ]
    return (
        read_financials(Store(spark, data_dir, output_dir))
        .select(*YEAR_KEY, *differences)
        .unpivot(YEAR_KEY, list(ACCOUNTING_RULES), "rule", "difference")
        .filter(F.abs("difference") > ROUNDING_TOLERANCE)
    )


def reporting_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find gaps of one or more years between two years with reported sales."""
    reported_df = read_financials(Store(spark, data_dir, output_dir)).filter(
        F.col("sales") != 0
    )
    year = F.col("year")
    previous_year = F.col("previous")
    return (
        reported_df.withColumn("previous", F.lag("year").over(year_window()))
        .filter(year - previous_year > 1)
        .select(
            "stock_id",
            (previous_year + 1).alias("first_year"),
            (year - 1).alias("last_year"),
            (year - previous_year - 1).alias("n_years"),
        )
    )


def metric_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag ratios far from the sector median, which may be extraction errors or unusual companies.

    `mad` is the median absolute deviation, which is robust to outliers.
    """
    group_keys = ["sector", "year", "metric"]
    values_df = materialize(
        classified_financials(Store(spark, data_dir, output_dir))
        .filter(F.col("sector") != "")
        .unpivot([*YEAR_KEY, "sector"], OUTLIER_METRICS, "metric", "value")
        .filter(F.col("value") != 0)
    )
    medians_df = exact_median(values_df, group_keys, "value").filter(
        F.col("n_values") >= MIN_VALUES
    )
    deviation = F.col("value") - F.col("median")
    mad = F.col("mad")
    deviations_df = salted_join(values_df, medians_df, group_keys, ["stock_id"])
    deviations_df = materialize(deviations_df.withColumn("distance", F.abs(deviation)))
    mad_df = exact_median(deviations_df, group_keys, "distance").select(
        *group_keys, F.col("median").alias("mad")
    )
    return (
        salted_join(deviations_df, mad_df.filter(mad > 0), group_keys, ["stock_id"])
        .filter(F.col("distance") > MAX_DEVIATIONS * mad)
        .select(
            *FACT_KEY,
            "sector",
            "value",
            "median",
            "mad",
            (deviation / mad).alias("score")
        )
    )


def unit_slips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect and correct sales that are off by a power of ten, e.g. after a page changed units.

    Expected sales are expenses plus operating profit. If that is unavailable, the geometric mean of
    the adjacent years' sales is used, provided the two are of similar magnitude.
    """

    def is_similar_magnitude(left: Column, right: Column) -> Column:
        return (left / right).between(1 / SIMILAR_SIZE, SIMILAR_SIZE)

    sales, factor = F.col("sales"), F.col("factor")
    previous_sales = value_at_year_offset(sales, -1)
    next_sales = value_at_year_offset(sales, 1)
    expected_sales = F.coalesce(
        positive_or_null(
            positive_or_null(F.col("expenses")) + F.col("operating_profit")
        ),
        F.when(
            is_similar_magnitude(previous_sales, next_sales),
            F.sqrt(previous_sales * next_sales),
        ),
    )
    return (
        read_financials(Store(spark, data_dir, output_dir))
        .filter(sales > 0)
        .select(*YEAR_KEY, sales, expected_sales.alias("expected_sales"))
        .withColumn(
            "factor", F.pow(10, F.round(F.log10(sales / F.col("expected_sales"))))
        )
        .withColumn("corrected_sales", sales / factor)
        .filter(
            (factor != 1)
            & is_similar_magnitude(F.col("corrected_sales"), F.col("expected_sales"))
        )
    )
