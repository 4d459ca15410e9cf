"""Company similarity by size, margin, asset intensity and debt, regardless of sector."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.operators.neighbours import euclidean, nearest_neighbours
from fundamill.plans.tables import read_financials
from fundamill.settings import AS_OF
from fundamill.sources.folders import materialize
from fundamill.sources.store import Store

FEATURES = ["size", "margin", "asset_intensity", "debt"]
N_PEERS = 5
N_CLUSTERS = 6


def financial_profiles(financials: DataFrame, year: int) -> DataFrame:
    """Compute standardised `FEATURES` for each security with the required metrics in `year`."""
    sales = F.col("sales")
    assets = F.col("total_assets")
    raw_features = (
        financials.filter((F.col("year") == year) & (sales > 0) & (assets > 0))
        .dropna(subset=["operating_profit", "borrowings"])
        .select(
            "stock_id",
            F.log(sales).alias("size"),
            (F.col("operating_profit") / sales).alias("margin"),
            F.log(assets / sales).alias("asset_intensity"),
            (F.col("borrowings") / assets).alias("debt"),
        )
    )
    stat_exprs = [
        F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in FEATURES
    ]

    def standardise(
        name: str, mean: float, stddev: float, has_variance: bool
    ) -> Column:
        return (F.col(name) - mean) / stddev if has_variance and stddev else F.lit(0.0)

    feature_stats = zip(FEATURES, raw_features.agg(*stat_exprs).first())
    return raw_features.withColumns(
        {name: standardise(name, *stats) for name, stats in feature_stats}
    )


def approx_financial_peers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Find each company's five nearest neighbours by last year's financial profile.

    The neighbour search is approximate, but the returned distances are exact.
    """
    profiles = financial_profiles(
        read_financials(Store(spark, data_dir, output_dir)), as_of.year - 1
    )
    peers = nearest_neighbours(profiles, "stock_id", FEATURES, N_PEERS)
    return peers.withColumnsRenamed({"rank": "peer_rank", "neighbour": "peer_id"})


def cluster_companies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Segment companies into six clusters by k-means on last year's financial profile.

    `distance` is the Euclidean distance to the cluster centroid (the mean of its members). Writes
    each cluster's size and centroid to `company_clusters`.
    """
    store = Store(spark, data_dir, output_dir)
    profiles = materialize(financial_profiles(read_financials(store), as_of.year - 1))
    if profiles.isEmpty():
        assignments = materialize(
            profiles.withColumn("cluster", F.lit(None).cast("int"))
        )
    else:
        vectors = profiles.withColumn("features", array_to_vector(F.array(*FEATURES)))
        # Only the row solver handles fewer distinct points than clusters.
        k_means = KMeans(
            k=N_CLUSTERS, seed=1, tol=1e-2, solver="row", predictionCol="cluster"
        )
        assignments = k_means.fit(vectors).transform(vectors)
    means = [F.avg(name).alias(f"mean_{name}") for name in FEATURES]
    clusters = assignments.groupBy("cluster").agg(
        F.count("*").alias("n_securities"), *means
    )
    clusters = store.write("company_clusters", clusters)
    distance = euclidean(
        [*map(F.col, FEATURES)], [F.col(f"mean_{name}") for name in FEATURES]
    )
    return assignments.join(F.broadcast(clusters), "cluster").select(
        "stock_id", "cluster", distance.alias("distance")
    )
