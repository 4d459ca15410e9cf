"""Audits for securities that the regular jobs silently misclassify or retry indefinitely."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundamill.functions import urls
from fundamill.functions.text import name_form, strip
from fundamill.operators import responses, securities
from fundamill.operators.responses import FETCH_ORDER
from fundamill.operators.skew import salted_join
from fundamill.sources.folders import materialize
from fundamill.sources.store import Store

# Minimum number of days on which a page must return 404 before its symbol is reported as dead.
MIN_MISSING_DAYS = 2


def misdirected_searches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find securities that would be enriched with another company's sector.

    Enrichment uses the first search hit without validation, so this checks every hit on a different
    symbol. It is the same company if the security's name matches the hit or a stored security with
    the hit's symbol. Otherwise `verdict` is `other_company`, or `undecided` if there are no names
    to compare.
    """
    store = Store(spark, data_dir, output_dir)
    stored = store.read("stock_base")
    resolved = securities.resolve_urls(
        securities.search_requests(stored), store.read("responses")
    )

    def normalize_name(column: str) -> Column:
        return name_form(urls.search_term(F.col(column)))

    is_same_symbol = F.col("hit_symbol").isin(
        F.col("symbol"), urls.search_term(F.col("symbol"))
    )
    mismatched_hits = materialize(
        resolved.dropna(subset="company_url")
        .withColumn("hit_symbol", urls.page_address(F.col("company_url"))["symbol"])
        .join(stored.select("stock_id", "symbol", "name"), "stock_id")
        .filter(~is_same_symbol.eqNullSafe(True))
    )
    # The collected set is bounded: a symbol has at most one security, and so one name, per exchange.
    names_by_symbol = stored.groupBy(F.col("symbol").alias("hit_symbol")).agg(
        F.collect_set(normalize_name("name")).alias("forms"),
        F.min("name").alias("stored_name"),
    )
    hit_names = F.array_compact(
        F.array_append(F.coalesce("forms", F.array()), normalize_name("hit_name"))
    )
    can_compare = normalize_name("name").isNotNull() & (F.size(hit_names) > 0)
    return (
        salted_join(
            mismatched_hits, names_by_symbol, ["hit_symbol"], ["stock_id"], "left"
        )
        .filter(~F.array_contains(hit_names, normalize_name("name")).eqNullSafe(True))
        .withColumn(
            "verdict", F.when(can_compare, "other_company").otherwise("undecided")
        )
        .withColumn("hit_name", F.coalesce("hit_name", "stored_name"))
        .select(
            "stock_id",
            "symbol",
            "name",
            "matched_by",
            "hit_symbol",
            "hit_name",
            "verdict",
        )
    )


def profile_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find enriched securities whose latest successful page has a different sector or industry.

    Enrichment never reprocesses a security, so a stale or blank sector would persist. Compares
    against the newer of the consolidated and standalone pages that has a complete profile.
    """
    store = Store(spark, data_dir, output_dir)
    stored = store.read("stock_base").filter(F.col("sector").isNotNull())
    stored = stored.select(
        "stock_id",
        "symbol",
        F.col("sector").alias("stored_sector"),
        F.col("industry").alias("stored_industry"),
    )
    company_pages = responses.with_symbol_and_variant(
        responses.company_pages(store.read("responses"))
    )
    latest_pages = responses.get_latest_pages(company_pages, stored.select("symbol"))
    valid_profiles = securities.profiles(
        latest_pages, keep=["symbol", *FETCH_ORDER]
    ).filter("error IS NULL")
    latest_profiles = responses.newest(valid_profiles, ["symbol"])

    def has_changed(name: str) -> Column:
        return ~strip(F.col(f"stored_{name}")).eqNullSafe(F.col(name))

    return (
        stored.join(latest_profiles.hint("merge"), "symbol")
        .filter(has_changed("sector") | has_changed("industry"))
        .select("stock_id", "stored_sector", "stored_industry", "sector", "industry")
    )


def dead_symbols(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find securities whose page has returned 404 on multiple days since its last successful fetch.

    Every refresh rejects them, so they stay due and waste requests indefinitely.
    """
    store = Store(spark, data_dir, output_dir)
    day = F.col("day")
    last_ok_on = F.col("last_ok_on")
    ok_day = F.when(F.col("loaded"), day)
    dead_urls = (
        responses.company_responses(store.read("responses"))
        .filter(F.col("status").isin(200, 404))
        .groupBy("url", F.col("fetched_at").cast("date").alias("day"))
        .agg(
            F.bool_or(responses.is_ok()).alias("loaded"),
            F.count_distinct("response_id").alias("n_requests"),
        )
        .withColumn("last_ok_on", F.max(ok_day).over(Window.partitionBy("url")))
        .filter(last_ok_on.isNull() | (day > last_ok_on))
        .groupBy("url", last_ok_on)
        .agg(
            F.min(day).alias("missing_since"),
            F.count("*").alias("n_days"),
            F.sum("n_requests").alias("n_requests"),
        )
        .filter(F.col("n_days") >= MIN_MISSING_DAYS)
    )
    stored = store.read("stock_base").select("stock_id", "index_id", "symbol")
    return stored.join(
        dead_urls, urls.consolidated_url(F.col("symbol")) == F.col("url")
    ).drop("url")
