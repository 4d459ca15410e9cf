"""Entity resolution for securities: matching by ISIN, by name, and transitively across both."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.functions.columns import evaluate_once
from fundamill.functions.isin import isin_validation_status, normalize_isin
from fundamill.functions.text import is_full_match, name_form
from fundamill.operators.graphs import connected_components
from fundamill.operators.similar_texts import find_similar_pairs
from fundamill.operators.skew import repartition_by_keys, with_group_aggregates
from fundamill.sources.folders import materialize
from fundamill.sources.store import Store

_BUCKETS_PER_NAME = 128


def _with_group_sizes(securities: DataFrame, key: str) -> DataFrame:
    return with_group_aggregates(
        securities,
        [key],
        ["stock_id"],
        n_securities=F.count("*"),
        n_sources=F.count_distinct("index_id"),
    )


def isin_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each security's ISIN, and count the securities and sources per valid ISIN."""
    securities = Store(spark, data_dir, output_dir).read("stock_base")
    with_isin = securities.withColumn("isin", normalize_isin(F.col("isin_number")))
    is_valid = F.col("state") == "valid"
    return (
        _with_group_sizes(with_isin, "isin")
        .withColumn("state", isin_validation_status(F.col("isin")))
        .select(
            "stock_id",
            "isin",
            "state",
            *[
                F.when(is_valid, F.col(name)).alias(name)
                for name in ("n_securities", "n_sources")
            ],
        )
    )


def similar_security_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair securities on different exchanges whose names are within an edit distance of two.

    This finds cross-listings with missing or incorrect ISINs. Distinct names are matched first,
    then joined to hash buckets per name and exchange, and finally to securities. This generates
    only the security pairs in the result, and spreads common names across tasks to avoid skew.
    """
    securities = Store(spark, data_dir, output_dir).read("stock_base")
    normalized_name = evaluate_once(name_form(F.col("name"))).alias("text")
    bucket = F.pmod(F.xxhash64("stock_id"), _BUCKETS_PER_NAME).alias("lot")
    bucketed = securities.select(
        "stock_id", "index_id", "isin_number", bucket, normalized_name
    )
    bucketed = materialize(bucketed.dropna(subset=["text"]))
    bucket_key = ["text", "index_id", "lot"]

    def join_side(
        pairs: DataFrame, df: DataFrame, side: str, join_keys: list[str]
    ) -> DataFrame:
        renamed = df.toDF(*[f"{column}_{side}" for column in df.columns])
        return pairs.join(renamed, [f"{key}_{side}" for key in join_keys])

    names = bucketed.select("text").distinct()
    buckets = bucketed.select(*bucket_key).distinct()
    exact_matches = names.select("text", "text", F.lit(0)).toDF(
        "text_a", "text_b", "distance"
    )
    pairs = find_similar_pairs(names).unionByName(exact_matches)
    pairs = join_side(join_side(pairs, buckets, "a", ["text"]), buckets, "b", ["text"])
    index_a = F.col("index_id_a")
    index_b = F.col("index_id_b")
    pairs = pairs.filter(
        F.when(F.col("distance") == 0, index_a < index_b).otherwise(index_a != index_b)
    )
    pairs = join_side(
        join_side(repartition_by_keys(pairs), bucketed, "a", bucket_key),
        bucketed,
        "b",
        bucket_key,
    )
    same_isin = F.coalesce(
        F.col("isin_number_a") == F.col("isin_number_b"), F.lit(False)
    )
    return pairs.select(
        F.least("stock_id_a", "stock_id_b").alias("stock_id_a"),
        F.greatest("stock_id_a", "stock_id_b").alias("stock_id_b"),
        "distance",
        same_isin.alias("same_isin"),
    )


def with_issuers(securities: DataFrame) -> DataFrame:
    """Return each security's `stock_id`, `index_id` and `issuer_id` (see `issuer_groups`)."""
    isin = normalize_isin(F.col("isin_number"))
    match_keys = (
        securities.select(
            "stock_id",
            F.when(is_full_match(isin, "[A-Z0-9]{12}"), isin).alias("code"),
            name_form(F.col("name")).alias("name"),
        )
        .unpivot("stock_id", ["code", "name"], "kind", "mark")
        .dropna()
    )
    # Linking to the lowest id per match key gives the same components as linking all pairs.
    edges = with_group_aggregates(
        match_keys, ["kind", "mark"], ["stock_id"], dst=F.min("stock_id")
    )
    components = connected_components(
        edges.select(F.col("stock_id").alias("src"), "dst")
    )
    return securities.join(
        components.toDF("stock_id", "issuer_id"), "stock_id", "left"
    ).select(
        "stock_id", "index_id", F.coalesce("issuer_id", "stock_id").alias("issuer_id")
    )


def issuer_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group securities into issuers using connected components over shared ISINs and names.

    The `issuer_id` is the lowest `stock_id` in the component.
    """
    security_issuers = with_issuers(
        Store(spark, data_dir, output_dir).read("stock_base")
    )
    return _with_group_sizes(security_issuers, "issuer_id").drop("index_id")
