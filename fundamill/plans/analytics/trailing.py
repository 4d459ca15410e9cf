"""Report the stored years that hold trailing-twelve-month (TTM) rather than annual figures."""

from pyspark.sql import DataFrame, SparkSession

from fundamill.operators.ttm import mark_ttm
from fundamill.plans.tables import read_financials
from fundamill.sources.schemas import METRICS
from fundamill.sources.store import Store


def mark_ttm_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag the stored company-years that hold trailing-twelve-month figures.

    These are stored under the next year and overlap the last reported year, which distorts growth
    rates and forecasts. Writes all financials with their flags to `marked_financials` and returns
    the flags; see `operators.ttm.mark_ttm` for their definitions.
    """
    store = Store(spark, data_dir, output_dir)
    flagged_df = mark_ttm(read_financials(store), store.read("page_archive"))
    return store.write("marked_financials", flagged_df).drop(*METRICS)
