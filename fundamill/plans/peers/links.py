"""Graph analysis of the peer links on company pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.functions import pages, urls
from fundamill.functions.text import null_if_empty, strip
from fundamill.operators import graphs, responses
from fundamill.operators.skew import salted_join
from fundamill.sources.folders import materialize
from fundamill.sources.store import Store


def peer_edges(symbols: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Return distinct (src, dst) edges from each symbol's latest successful consolidated page."""
    pages.limit_arrow_batches(fetch_log.sparkSession)
    company_pages = responses.with_symbol_and_variant(
        responses.company_pages(fetch_log)
    )
    consolidated = company_pages.filter(F.col("variant") == urls.CONSOLIDATED)
    latest_pages = responses.get_latest_pages(consolidated, symbols.select("symbol"))
    peer_symbols = F.transform(
        pages.extract_peer_links(F.col("body")),
        lambda link: urls.page_address(link, site="")["symbol"],
    )
    edges = latest_pages.select(
        F.col("symbol").alias("src"),
        F.explode(F.array_distinct(peer_symbols)).alias("dst"),
    )
    edges = materialize(edges.filter(F.col("src") != F.col("dst")))
    return materialize(salted_join(edges, symbols.toDF("dst"), ["dst"], ["src"]))


def peer_graph_rank(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank companies by PageRank on the peer graph, so the most central can be refreshed first."""
    store = Store(spark, data_dir, output_dir)
    symbols = store.read("stock_base").select("symbol").distinct()
    edges = peer_edges(symbols, store.read("responses"))
    ranks = graphs.page_rank(symbols, edges).withColumnRenamed("node", "symbol")
    degrees = (
        edges.unpivot([], ["src", "dst"], "end", "symbol")
        .groupBy("symbol")
        .agg(
            F.count_if(F.col("end") == "dst").alias("n_in"),
            F.count_if(F.col("end") == "src").alias("n_out"),
        )
    )
    return (
        ranks.join(degrees, "symbol", "left")
        .fillna(0)
        .select(*degrees.columns, "score")
    )


def sector_from_peers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest a sector for each unclassified symbol from its nearest classified peer.

    The graph is treated as undirected, and paths may pass through other unclassified symbols.
    """
    store = Store(spark, data_dir, output_dir)
    sector = F.min(null_if_empty(strip(F.col("sector")))).alias("sector")
    symbols = store.read("stock_base").groupBy("symbol").agg(sector)
    edges = peer_edges(symbols.select("symbol"), store.read("responses"))
    seeds = (
        symbols.dropna()
        .select("symbol", F.struct("symbol", "sector"))
        .toDF("node", "seed")
    )
    nearest = graphs.nearest_seeds(edges, seeds).withColumnRenamed("node", "symbol")
    return (
        symbols.filter(F.col("sector").isNull())
        .join(nearest, "symbol", "left")
        .select(
            "symbol",
            "hops",
            F.col("seed.symbol").alias("nearest_symbol"),
            F.col("seed.sector").alias("suggested_sector"),
        )
    )
