"""Sector and industry peer comparisons. No step loads an entire sector into a single task."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.functions.columns import null_if_zero, safe_divide
from fundamill.operators.facts import YEAR_KEY
from fundamill.operators.keyed import top_n_per_key
from fundamill.operators.ordered import exact_median, running_total
from fundamill.operators.skew import salted_join
from fundamill.plans.tables import read_financials
from fundamill.sources.folders import materialize
from fundamill.sources.schemas import METRICS
from fundamill.sources.store import Store

_INDUSTRY_YEAR = ["industry", "year"]

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def classified_financials(store: Store) -> DataFrame:
    """Return yearly financials with sector and industry, for securities still in `stock_base`."""
    classifications_df = store.read("stock_base").select(
        "stock_id", "sector", "industry"
    )
    return read_financials(store).join(classifications_df, "stock_id")


def _industry_sales(store: Store) -> DataFrame:
    return classified_financials(store).filter(
        (F.col("sales") > 0) & (F.col("industry") != "")
    )


def sector_year_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll up yearly sales and profit to industry, sector and market level.

    `level` distinguishes subtotal rows from groups whose sector or industry is null.
    """
    financials_df = classified_financials(Store(spark, data_dir, output_dir)).filter(
        F.col("sales") > 0
    )
    level = (
        F.when(F.grouping("sector") == 1, "market")
        .when(F.grouping("industry") == 1, "sector")
        .otherwise("industry")
    )
    sales_with_margin = F.when(F.col("operating_profit").isNotNull(), F.col("sales"))
    agg_exprs = {
        "n_securities": F.count("*"),
        "total_sales": F.sum("sales"),
        "total_net_profit": F.sum("net_profit"),
        "operating_margin": F.sum("operating_profit") / F.sum(sales_with_margin),
        "n_loss_making": F.count_if(F.col("net_profit") < 0),
    }
    group_keys = ["year", "sector", "industry"]
    return (
        financials_df.groupingSets(
            [group_keys, group_keys[:2], group_keys[:1]], *group_keys
        )
        .agg(
            level.alias("level"),
            *[expr.alias(name) for name, expr in agg_exprs.items()],
        )
        .select("year", "level", "sector", "industry", *agg_exprs)
    )


def industry_peer_ranks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank companies by sales per industry and year, and compare their margins to the median."""
    sales_df = _industry_sales(Store(spark, data_dir, output_dir))
    sales_df = materialize(sales_df.select("stock_id", *_INDUSTRY_YEAR, "sales", "opm"))
    rank_keys = [*_INDUSTRY_YEAR, "sales"]
    tie_counts_df = sales_df.groupBy(*rank_keys).count()
    ranks_df = running_total(tie_counts_df, _INDUSTRY_YEAR, ["sales"], F.col("count"))
    ranked_df = salted_join(sales_df, ranks_df, rank_keys, ["stock_id"])
    medians_df = exact_median(sales_df, _INDUSTRY_YEAR, "opm")
    n_peers = F.col("total")
    running_count = F.col("running")
    return salted_join(
        ranked_df, medians_df, _INDUSTRY_YEAR, ["stock_id"], "left"
    ).select(
        *YEAR_KEY,
        "industry",
        n_peers.alias("n_peers"),
        (n_peers - running_count + 1).alias("sales_rank"),
        F.zeroifnull(safe_divide(running_count - F.col("count"), n_peers - 1)).alias(
            "sales_percentile"
        ),
        F.col("median").alias("median_opm"),
        (F.col("opm") - F.col("median")).alias("opm_gap"),
    )


def industry_concentration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute sales concentration per industry and year, and identify the market leader.

    `hhi` is the Herfindahl-Hirschman index, the sum of the squared market shares.
    """
    sales_df = _industry_sales(Store(spark, data_dir, output_dir))
    sales = F.col("sales")
    totals_df = sales_df.groupBy(*_INDUSTRY_YEAR).agg(
        F.count("*").alias("n_securities"),
        F.sum(sales).alias("total"),
        (F.sum(sales * sales) / F.sum(sales) / F.sum(sales)).alias("hhi"),
    )
    leaders_df = (
        top_n_per_key(sales_df, _INDUSTRY_YEAR, [sales.desc(), "stock_id"], 3, "place")
        .groupBy(*_INDUSTRY_YEAR)
        .agg(
            F.sum(sales).alias("top3"),
            F.min_by("stock_id", "place").alias("leader_stock_id"),
        )
    )
    top3_share = (F.col("top3") / F.col("total")).alias("top3_share")
    return totals_df.join(leaders_df, _INDUSTRY_YEAR).select(
        *_INDUSTRY_YEAR, "n_securities", "hhi", top3_share, "leader_stock_id"
    )


def approx_metric_quantiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate sector benchmarks: each metric's 10th, 50th and 90th percentile per year.

    Zeros are excluded because they may represent missing values.
    """
    financials_df = classified_financials(Store(spark, data_dir, output_dir))
    percentiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

    def summarize_metric(metric: str) -> Column:
        value = null_if_zero(F.col(metric))
        quantiles = F.percentile_approx(
            value, list(percentiles.values()), _QUANTILE_ACCURACY
        )
        return F.struct(F.count(value).alias("n_values"), quantiles.alias("at")).alias(
            metric
        )

    group_keys = ["sector", "year"]
    estimates = [
        F.col("summary.at")[index].alias(name) for index, name in enumerate(percentiles)
    ]
    return (
        financials_df.groupBy(*group_keys)
        .agg(*map(summarize_metric, METRICS))
        .unpivot(group_keys, METRICS, "metric", "summary")
        .select(*group_keys, "metric", "summary.n_values", *estimates)
        .filter(F.col("n_values") > 0)
    )
