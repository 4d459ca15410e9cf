"""Detect trailing-twelve-month (TTM) figures that are stored as reported years."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundamill.functions import pages
from fundamill.functions.columns import evaluate_once
from fundamill.functions.statements import year_column_index, periods
from fundamill.operators.skew import repartition_scan
from fundamill.sources.schemas import METRICS, PROFIT_AND_LOSS


def _any_nonzero(metrics: list[str]) -> Column:
    return F.exists(F.array_compact(F.array(*metrics)), lambda value: value != 0)


def mark_ttm(financials: DataFrame, archive: DataFrame) -> DataFrame:
    """Add an `is_ttm` flag and its two underlying indicators to the wide yearly table.

    `page_kind` is `ttm` or `year` if the archived page's profit and loss table has a column for the
    row's year. `zero_filled` is true for a security's latest row if only its profit and loss
    metrics have nonzero values, as happens when it comes from a TTM column. Such a row is flagged
    `is_outdated` if the page already reports that year.
    """
    pages.limit_arrow_batches(financials.sparkSession)
    pnl_table = pages.statement_tables(F.col("html"), ["profit-loss"])[0]
    periods_df = repartition_scan(archive, "stock_id", "html").select(
        "stock_id", evaluate_once(periods(pnl_table["headers"])).alias("periods")
    )
    page_kind = F.get("periods", year_column_index(F.col("periods"), F.col("year")))[
        "kind"
    ]
    pnl_metrics = PROFIT_AND_LOSS.split()
    zero_filled = (
        (F.col("year") == F.max("year").over(Window.partitionBy("stock_id")))
        & _any_nonzero(pnl_metrics)
        & ~_any_nonzero([metric for metric in METRICS if metric not in pnl_metrics])
    )
    return (
        financials.join(periods_df, "stock_id", "left")
        .select(
            *financials.columns,
            page_kind.alias("page_kind"),
            zero_filled.alias("zero_filled")
        )
        .withColumn(
            "is_ttm", F.col("zero_filled") | F.col("page_kind").eqNullSafe("ttm")
        )
        .withColumn(
            "is_outdated", F.col("zero_filled") & F.col("page_kind").eqNullSafe("year")
        )
    )
