"""Fundamentals refresh jobs: parse the fetched pages of due securities and archive them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.functions.statements import ACCEPTED
from fundamill.functions.urls import STANDALONE
from fundamill.operators.facts import YEAR_KEY, clustered
from fundamill.operators.worklist import dated_pages
from fundamill.plans.refresh.decisions import decide
from fundamill.plans.refresh.planning import find_due_securities
from fundamill.plans.securities.load import (
    add_listed_securities,
    fill_profiles,
    mark_new,
)
from fundamill.plans.tables import (
    MergedFacts,
    read_financials,
    read_for_source,
    record_rejects,
    read_facts,
    upsert_page_facts,
)
from fundamill.settings import AS_OF
from fundamill.sources.folders import materialize
from fundamill.sources.schemas import METRICS
from fundamill.sources.store import Store

# The only security columns that a refresh needs.
_SECURITY_COLUMNS = ("stock_id", "symbol", "index_id", "sector")


def _build_refresh_decisions(
    store: Store,
    as_of: datetime,
    source: str | None,
    securities: str | DataFrame = "stock_base",
) -> DataFrame:
    due_securities = find_due_securities(store, as_of, source, securities).select(
        *_SECURITY_COLUMNS
    )
    return decide(store, due_securities, as_of.year)


def _load_counts(securities: DataFrame, decisions: DataFrame) -> DataFrame:
    is_accepted = F.col("outcome") == ACCEPTED
    n_metrics = F.col("n_metrics")
    n_years = F.col("n_years")
    count_exprs = {
        "n_due": F.lit(1),
        "n_accepted": F.when(is_accepted, 1),
        "n_standalone": F.when(is_accepted & (F.col("variant") == STANDALONE), 1),
        "n_rejected": F.when(~is_accepted, 1),
        "page_chars": F.col("page_chars"),
        "n_facts": n_metrics * n_years,
        "n_years": F.when(n_metrics > 0, n_years),
    }
    group_keys = ["index_id", "sector"]
    security_counts = securities.select(*group_keys, F.lit(1).alias("n_securities"))
    decision_counts = decisions.withColumns(count_exprs).select(
        *group_keys, *count_exprs
    )
    return (
        security_counts.unionByName(decision_counts, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            *[
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("n_securities", *count_exprs)
            ]
        )
    )


def store_facts(
    store: Store,
    as_of: datetime,
    source: str | None,
    securities: str | DataFrame = "stock_base",
) -> tuple[DataFrame, MergedFacts]:
    """Write facts, rejects and load counts (refresh step 1). Return decisions and merged facts."""
    decisions = _build_refresh_decisions(store, as_of, source, securities)
    merged = upsert_page_facts(store, decisions)
    record_rejects(store, "refresh", decisions, success=ACCEPTED)
    store.write(
        "load_counts",
        _load_counts(read_for_source(store, securities, source), decisions),
    )
    return decisions, merged


def archive_pages(store: Store, decisions: DataFrame, as_of: datetime) -> None:
    """Archive the raw accepted pages (refresh step 2), so their securities are no longer due.

    This runs last, so a restart after any earlier failure reprocesses the same securities.
    """
    accepted = decisions.filter(F.col("outcome") == ACCEPTED)
    store.write("page_archive", dated_pages(accepted, as_of), part=True)


def _with_fact_counts(df: DataFrame, facts: DataFrame) -> DataFrame:
    counts = facts.groupBy("stock_id")
    counts = counts.agg(F.count("*").alias("n_facts"), F.max("year").alias("last_year"))
    return df.join(counts, "stock_id", "left").fillna(0, ["n_facts"])


def refresh_fundamentals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    source: str | None = None,
) -> DataFrame:
    """Parse the fetched pages of all due securities into validated yearly facts, and archive them.

    Uses the consolidated page, falling back to the standalone page if its quality is suspect.
    Writes `yearly_facts`, `rejects`, `load_counts` and finally `page_archive`, and returns all
    facts. A rejected security stays due, but its page is not reread until a newer one is fetched.
    """
    store = Store(spark, data_dir, output_dir)
    decisions, merged = store_facts(store, as_of, source)
    archive_pages(store, decisions, as_of)
    return merged.whole.drop("change")


def publish_yearly_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    source: str | None = None,
) -> DataFrame:
    """Run the refresh and publish `yearly_financials`, with one row per security and year.

    A value is overwritten only if a page supplied that metric. Metrics without a column stay in
    the fact table and are listed in `metrics_without_column`. The returned rows also include a
    `refreshed` flag and `n_other_metrics`, the number of such unmapped metrics this run loaded.
    Pages are archived last, so an interrupted run returns the same result when restarted.
    """
    store = Store(spark, data_dir, output_dir)
    decisions, merged = store_facts(store, as_of, source)
    upserted_facts = merged.touched.filter(F.col("change") != "kept")
    is_unmapped = ~F.col("metric").isin(METRICS)
    unmapped = upserted_facts.filter(is_unmapped).groupBy("metric")
    n_securities = F.count_distinct("stock_id").alias("n_securities")
    store.write(
        "metrics_without_column",
        unmapped.agg(n_securities, F.count("*").alias("n_facts")),
    )
    refresh_stats = upserted_facts.groupBy(*YEAR_KEY).agg(
        F.lit(True).alias("refreshed"),
        F.count_if(is_unmapped).cast("int").alias("n_other_metrics"),
    )
    financials = store.write("yearly_financials", clustered(read_financials(store)))
    archive_pages(store, decisions, as_of)
    return financials.join(refresh_stats, YEAR_KEY, "left").fillna(
        {"refreshed": False, "n_other_metrics": 0}
    )


def load_then_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    source: str | None = None,
) -> DataFrame:
    """Run the securities load and then the refresh, so new listings get financials in the same run.

    Returns the outcome for each security. Both stages write to the same `rejects` table.
    """
    store = Store(spark, data_dir, output_dir)
    new_securities = add_listed_securities(store, source)
    fill_profiles(store, source)
    # The load writes incremental parts; materialize so the three steps below don't each merge them.
    securities = materialize(store.read("stock_base").select(*_SECURITY_COLUMNS))
    decisions, merged = store_facts(store, as_of, source, securities)
    archive_pages(store, decisions, as_of)
    return (
        _with_fact_counts(mark_new(securities, new_securities), merged.whole)
        .join(decisions.select("stock_id", "outcome"), "stock_id", "left")
        .fillna("not_due", ["outcome"])
        .select(
            "index_id", "symbol", "is_new", "sector", "outcome", "n_facts", "last_year"
        )
    )


def resume_stopped_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Test recovery by stopping a refresh between the fact and archive writes, then restarting it.

    The restart runs the regular job and shares state only through the output directory. Returns
    each archived page's digest and fact count, for comparison with an uninterrupted run.
    """
    store = Store(spark, data_dir, output_dir)
    store_facts(store, as_of, source=None)
    # The restarted job reads back the persisted facts and tracks which rows it has replaced.
    facts = refresh_fundamentals(spark, data_dir, store.output_dir, as_of)
    return _with_fact_counts(store.read("page_archive"), facts).select(
        "stock_id", "modifiedon", F.sha2("html", 256).alias("html_sha256"), "n_facts"
    )


def refresh_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    source: str | None = None,
) -> DataFrame:
    """Return the page a refresh would store for each due security, or the rejection reason.

    Writes `accepted_securities` and `rejects` without modifying the facts or the archive.
    """
    store = Store(spark, data_dir, output_dir)
    outcomes = _build_refresh_decisions(store, as_of, source).select(
        "stock_id", "variant", "outcome", "response_id"
    )
    store.write("accepted_securities", outcomes.filter(F.col("outcome") == ACCEPTED))
    record_rejects(store, "refresh", outcomes, success=ACCEPTED)
    return outcomes


def refresh_load_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    source: str | None = None,
) -> DataFrame:
    """Return the due, stored and rejected counts a refresh would produce per source and sector."""
    store = Store(spark, data_dir, output_dir)
    return _load_counts(
        read_for_source(store, "stock_base", source),
        _build_refresh_decisions(store, as_of, source),
    )
