"""Ingest external data into the output directory for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundamill.errors import UsageError
from fundamill.operators.responses import FETCH_ORDER
from fundamill.plans.securities.load import reserve_stock_ids
from fundamill.plans.tables import source_id
from fundamill.sources.database import Database
from fundamill.sources.schemas import LOG_KEYS, SCHEMAS
from fundamill.sources.store import Store
from fundamill.sources.text_files import listing_lines


def _append_to_log(store: Store, table: str, df: DataFrame) -> DataFrame:
    """Append rows with new keys to a log table as a separate part, since the input may still grow."""
    if store.has(table):
        df = df.join(store.read(table), LOG_KEYS[table], "left_anti")
    if table == "responses":
        # Cluster files by fetch date so that a refresh can skip the dates it doesn't need.
        df = df.orderBy(*FETCH_ORDER)
    store.write(table, df, part=True)
    return store.read(table)


def import_listing_files(
    spark: SparkSession, data_dir: str, output_dir: str, files: str, source: str
) -> DataFrame:
    """Append a source's downloaded CSV files to `listing_lines` for the securities load.

    A record with multiline quoted fields becomes one row. Re-importing an unchanged file is a
    no-op.
    """
    store = Store(spark, data_dir, output_dir)
    lines = listing_lines(spark, files, source_id(store, source))
    return _append_to_log(store, "listing_lines", lines)


def import_database_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    table: str,
    origin: str | None = None,
) -> DataFrame:
    """Import an input table from a relational database, casting it to its declared schema.

    Log tables such as `responses` are appended to; all other tables are overwritten.
    `origin` is the source table or view if its name differs; the column names must match.
    See `Database.from_settings` for the connection settings.
    """
    if table not in SCHEMAS:
        raise UsageError(f"{table!r} is none of the input tables {', '.join(SCHEMAS)}.")
    schema = StructType.fromDDL(SCHEMAS[table])
    database = Database.from_settings(spark, embedded_in=output_dir)
    raw_df = database.read(origin or table, split_by=schema.names[0])
    typed_df = raw_df.select(
        *[F.col(field.name).cast(field.dataType).alias(field.name) for field in schema]
    )
    store = Store(spark, data_dir, output_dir)
    if table in LOG_KEYS:
        return _append_to_log(store, table, typed_df)
    if "stock_id" in schema.names:
        reserve_stock_ids(store, typed_df)
    return store.write(table, typed_df)
