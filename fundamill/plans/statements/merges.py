"""Jobs that convert incoming statements to facts and upsert them into the fact table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.operators import facts, statements
from fundamill.plans.tables import read_facts, upsert_page_facts
from fundamill.settings import AS_OF
from fundamill.sources.folders import materialize
from fundamill.sources.schemas import FACTS
from fundamill.sources.store import Store


def _chosen_pages(store: Store, as_of: datetime) -> DataFrame:
    return statements.choose_delivered_variant(
        store.read("statement_tables"), as_of.year
    )


def incoming_facts(store: Store, as_of: datetime) -> DataFrame:
    """Extract yearly facts from the selected page of each company in `statement_tables`."""
    return statements.yearly_facts(_chosen_pages(store, as_of))


def align_yearly_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Convert each company's five accepted statements to facts aligned on a common set of years.

    Blank cells and years missing from a statement are filled with 0, with `is_reported` false.
    """
    return incoming_facts(Store(spark, data_dir, output_dir), as_of)


def pivot_yearly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Pivot incoming facts to one row per company and year, and write `incoming_financials`."""
    store = Store(spark, data_dir, output_dir)
    return store.write(
        "incoming_financials", facts.to_wide(incoming_facts(store, as_of))
    )


def unpivot_financials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the wide yearly table to `yearly_facts`, where new metrics need no schema change.

    Previously merged facts are newer than the wide table and are preserved. The table is
    clustered by `stock_id`, so later merges read only the files of the affected securities.
    """
    store = Store(spark, data_dir, output_dir)
    return store.write(FACTS, facts.clustered(read_facts(store)))


def upsert_yearly_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Upsert incoming statements into `yearly_facts`, overwriting only facts with matching keys.

    Zero-filled values also overwrite. Writes the number of years per company to `years_loaded`.
    """
    store = Store(spark, data_dir, output_dir)
    merged = upsert_page_facts(store, materialize(_chosen_pages(store, as_of)))
    upserts_by_stock = merged.touched.filter(F.col("change") != "kept").groupBy(
        "stock_id"
    )
    store.write(
        "years_loaded", upserts_by_stock.agg(F.count_distinct("year").alias("n_years"))
    )
    return merged.whole


def upsert_reported_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Upsert only reported values into `yearly_facts`, so blanks never overwrite stored values."""
    store = Store(spark, data_dir, output_dir)
    chosen_pages = materialize(_chosen_pages(store, as_of))
    merged = upsert_page_facts(store, chosen_pages, reported_only=True).whole
    origin = F.when(F.col("change") == "kept", "stored").otherwise("incoming")
    return merged.select(*facts.FACT_KEY, "value", origin.alias("origin"))
