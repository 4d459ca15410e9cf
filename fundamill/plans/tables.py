"""Read and write helpers for tables shared across jobs: listing records, facts and rejects."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundamill.errors import UsageError
from fundamill.functions.statements import ACCEPTED
from fundamill.operators import facts, keyed, listings, statements
from fundamill.operators.ttm import mark_ttm
from fundamill.sources.folders import materialize
from fundamill.sources.schemas import FACTS
from fundamill.sources.store import RowFilter, Store

REJECTS_TABLE = "rejects"


class MergedFacts(NamedTuple):
    """The fact table after a merge, with each fact's change type in the `change` column."""

    touched: DataFrame
    """All facts of the securities with incoming data. Only these were shuffled and written."""
    untouched: DataFrame

    @property
    def whole(self) -> DataFrame:
        """The full fact table: the union of `touched` and `untouched`."""
        return self.touched.unionByName(
            self.untouched.withColumn("change", F.lit("kept"))
        )


def source_id(store: Store, name: str) -> int:
    """Look up the `index_id` of a listing source by name."""
    request = store.spark.range(1, numPartitions=1).select(F.lit(name).alias("request"))
    index_id = listings.find_sources(request, store.read("index_base")).first()[
        "index_id"
    ]
    if index_id is None:
        raise UsageError(f"No listing source is named {name.upper()!r}.")
    return index_id


def read_for_source(
    store: Store, table: str | DataFrame, source: str | None
) -> DataFrame:
    """Read a table filtered to the named listing source, or unfiltered if `source` is None."""
    df = store.read(table) if isinstance(table, str) else table
    return (
        df
        if source is None
        else df.filter(F.col("index_id") == source_id(store, source))
    )


def listing_records(store: Store) -> DataFrame:
    """Parse all listing files and return their valid records."""
    parsed = listings.parse_listings(
        store.read("listing_lines"), store.read("index_base")
    )
    return listings.valid_records(parsed)


def validate_listings(
    store: Store, lines: DataFrame, strict: bool = False
) -> DataFrame:
    """Return the parsed lines, and write `refused_listing_files` and `skipped_listing_lines`."""
    parsed = materialize(
        listings.parse_listings(lines, store.read("index_base"), strict)
    )
    store.write(
        "refused_listing_files",
        listings.file_statuses(listings.rejected_file_lines(parsed)),
    )
    store.write("skipped_listing_lines", listings.skipped_lines(parsed))
    return parsed


def read_facts(store: Store, row_filter: RowFilter = lambda df: df) -> DataFrame:
    """Read the long fact table, optionally limited to the securities selected by `row_filter`."""
    return store.read(FACTS, pick=row_filter)


def read_financials(store: Store, without_ttm: bool = False) -> DataFrame:
    """Read the wide yearly table with all subsequent fact upserts applied.

    `without_ttm` excludes rows that hold trailing-twelve-month (TTM) values.
    """
    wide = store.read("yearly_financials")
    if store.written_path(FACTS):
        wide = facts.upsert_into_wide(wide, store.read(FACTS, written_only=True))
    if without_ttm:
        return (
            mark_ttm(wide, store.read("page_archive"))
            .filter("NOT is_ttm")
            .select(*wide.columns)
        )
    return wide


def upsert_page_facts(
    store: Store, pages: DataFrame, reported_only: bool = False
) -> MergedFacts:
    """Upsert facts from accepted pages into the fact table.

    `pages` must be materialized and contain `stock_id` and a validated `page`. Only the affected
    securities' files are read, and only their stored rows are unpivoted and shuffled.
    """
    accepted = pages.filter(F.col("page.verdict") == ACCEPTED)
    incoming = statements.yearly_facts(accepted).filter(
        F.col("is_reported") | (not reported_only)
    )
    stock_ids = keyed.KeySet.of(accepted.select("stock_id"))
    stored, untouched = (
        read_facts(store, fn) for fn in (stock_ids.among, stock_ids.others)
    )
    touched = store.write(
        FACTS, facts.merge_facts(stored, incoming, stock_ids), part=True
    )
    return MergedFacts(touched, untouched)


def record_rejects(
    store: Store, stage: str, outcomes: DataFrame, success: str
) -> DataFrame:
    """Update the shared table of unresolved rejects (stock_id, stage, reason) for a stage.

    For each security in `outcomes`, any previous reject for the stage is removed, and a new one is
    inserted unless its `outcome` equals `success`. This makes reruns idempotent.
    """
    reason = F.when(F.col("outcome") != success, F.col("outcome"))
    rejects = outcomes.select(
        "stock_id", F.lit(stage).alias("stage"), reason.alias("reason")
    )
    if store.written_path(REJECTS_TABLE):
        rejects = keyed.upsert(
            store.read(REJECTS_TABLE), rejects, ["stock_id", "stage"]
        )
    return store.write(REJECTS_TABLE, rejects.filter(F.col("reason").isNotNull()))
