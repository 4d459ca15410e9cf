"""Per-company time series reports. Each window partition holds one security, one row per year."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fundamill.functions.columns import positive_or_null, safe_divide
from fundamill.operators.facts import YEAR_KEY
from fundamill.plans.tables import read_financials
from fundamill.settings import AS_OF
from fundamill.sources.store import Store

# Maps each growth rate column to its (metric, period in years).
GROWTH_RATES = {
    "sales_growth": ("sales", 1),
    "profit_growth": ("net_profit", 1),
    "sales_cagr_3y": ("sales", 3),
    "sales_cagr_5y": ("sales", 5),
    "profit_cagr_3y": ("net_profit", 3),
}

# Quality screen settings: lookback in years, minimum return in percent, and minimum growth factor.
SCREEN_YEARS = 5
MIN_RETURN = 15
MIN_GROWTH = 1.5

# Minimum change in promoter holding to report, in percentage points.
MIN_SHIFT = 5


def year_window() -> WindowSpec:
    """Return a window partitioned by security and ordered by year."""
    return Window.partitionBy("stock_id").orderBy("year")


def value_at_year_offset(value: Column, offset: int) -> Column:
    """Return the security's value exactly `offset` years later (earlier if negative), or null."""
    return F.max(value).over(year_window().rangeBetween(offset, offset))


def _equity() -> Column:
    return F.col("equity_capital") + F.col("reserves")


def growth_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    without_ttm: bool = False,
) -> DataFrame:
    """Compute year-over-year and compound annual growth of sales and profit, as fractions.

    A rate requires positive start and end values; missing years are not filled from other years.
    `without_ttm` excludes the rows flagged by `mark_ttm_years`.
    """

    def compute_cagr(metric: str, years: int) -> Column:
        value = positive_or_null(F.col(metric))
        return F.pow(value / value_at_year_offset(value, -years), 1 / years) - 1

    rates = [compute_cagr(*spec).alias(name) for name, spec in GROWTH_RATES.items()]
    return read_financials(Store(spark, data_dir, output_dir), without_ttm).select(
        *YEAR_KEY, *rates
    )


def financial_ratios(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute profitability, leverage and cash ratios; each requires a positive denominator."""
    profit = F.col("net_profit")
    sales = F.col("sales")
    interest = F.col("interest")
    mean_equity = (_equity() + value_at_year_offset(_equity(), -1)) / 2
    return read_financials(Store(spark, data_dir, output_dir)).select(
        *YEAR_KEY,
        safe_divide(profit, sales).alias("net_margin"),
        safe_divide(sales, F.col("total_assets")).alias("asset_turnover"),
        safe_divide(F.col("borrowings"), _equity()).alias("debt_to_equity"),
        safe_divide(F.col("profit_before_tax") + interest, interest).alias(
            "interest_cover"
        ),
        safe_divide(profit, mean_equity).alias("return_on_equity"),
        (F.col("operating_cash_flow") + F.col("investing_cash_flow")).alias(
            "free_cash_flow"
        ),
    )


def quality_screen(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Screen for five full years of good returns, profits, growth and modest debt.

    Only securities with all five years are screened, and a missing value fails its check.
    """
    store = Store(spark, data_dir, output_dir)
    first_year = as_of.year - SCREEN_YEARS
    last_year = as_of.year - 1

    def is_met_every_year(condition: Column) -> Column:
        return F.count_if(condition) == SCREEN_YEARS

    def value_at_year(year: int, value: Column) -> Column:
        return F.max(F.when(F.col("year") == year, value))

    sales = F.col("sales")
    checks = {
        "good_returns": is_met_every_year(F.coalesce("roce", "roe") >= MIN_RETURN),
        "always_profitable": is_met_every_year(F.col("net_profit") > 0),
        "growing": value_at_year(last_year, sales)
        >= MIN_GROWTH * value_at_year(first_year, positive_or_null(sales)),
        "modest_debt": value_at_year(
            last_year, positive_or_null(_equity()) >= F.col("borrowings")
        ),
    }
    results = [check.eqNullSafe(True).alias(name) for name, check in checks.items()]
    return (
        read_financials(store)
        .filter(F.col("year").between(first_year, last_year))
        .groupBy("stock_id")
        .agg(F.count("*").alias("n_years"), *results)
        .filter(F.col("n_years") == SCREEN_YEARS)
        .join(store.read("stock_base"), "stock_id")
        .select("stock_id", "symbol", *checks, F.least(*checks).alias("passes"))
    )


def ownership_shifts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find large changes in promoter holding, with the institutional change over the same period.

    Years without shareholding data are skipped.
    """

    def compute_change(holding_col: str) -> Column:
        return F.round(F.col(holding_col) - F.lag(holding_col).over(year_window()), 2)

    return (
        read_financials(Store(spark, data_dir, output_dir))
        .filter(F.col("promoters") > 0)
        .select(
            *YEAR_KEY,
            F.lag("year").over(year_window()).alias("previous_year"),
            compute_change("promoters").alias("promoter_change"),
            compute_change("institutions").alias("institution_change"),
        )
        .filter(F.abs("promoter_change") >= MIN_SHIFT)
    )
