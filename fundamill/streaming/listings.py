"""Detect newly listed securities as listing files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.operators import listings
from fundamill.operators.keyed import last_per_key
from fundamill.operators.listings import SECURITY_KEY
from fundamill.sources.folders import materialized
from fundamill.sources.schemas import SCHEMAS
from fundamill.sources.store import Store
from fundamill.streaming.feeds import run_available_now, read_stream
from fundamill.streaming.sinks import UpsertTable

_VALUE_COLUMNS = ("name", "date_of_listing", "isin_number")


def _merge_observations(sightings: DataFrame) -> DataFrame:
    earliest = F.min(F.struct("first_seen", "file_id", "line_no", *_VALUE_COLUMNS))
    return (
        sightings.groupBy(*SECURITY_KEY)
        .agg(earliest.alias("first"), F.max("last_seen").alias("last_seen"))
        .select(*SECURITY_KEY, "first.*", "last_seen")
    )


def _merge_quarantined_lines(lines: DataFrame) -> DataFrame:
    return last_per_key(lines, ["file_id", "line_no"], ["batch_id"]).filter(
        "reason <> 'header'"
    )


def quarantined_lines(store: Store) -> UpsertTable:
    """Return the table of streamed lines that yield no record, with reason and missing columns."""
    schema = (
        f"{SCHEMAS['listing_lines']}, reason STRING, missing STRING, batch_id BIGINT"
    )
    return UpsertTable(
        store, "quarantined_listing_lines", schema, _merge_quarantined_lines
    )


def rejected_files(store: Store) -> DataFrame:
    """Return streamed files that lack required columns or whose header has not arrived yet."""
    return listings.file_statuses(
        listings.rejected_file_lines(quarantined_lines(store).read())
    )


def stream_new_securities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert listed securities that are missing from `stock_base` into `new_securities`.

    Each security takes its values from its earliest record, even if that record arrives last. Files
    missing required columns go to `refused_listing_files`, and their lines to
    `quarantined_listing_lines`. A large file may span several batches, so lines that arrive before
    their header are also quarantined until it arrives.
    """
    store = Store(spark, data_dir, output_dir)
    headers = UpsertTable(
        store, "header_lines", SCHEMAS["listing_lines"], DataFrame.distinct
    )
    quarantine = quarantined_lines(store)
    new_securities = UpsertTable(
        store,
        "new_securities",
        "index_id BIGINT, symbol STRING, name STRING, date_of_listing DATE, isin_number STRING, "
        "first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ, file_id BIGINT, line_no INT",
        _merge_observations,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_headers = batch.filter(F.col("line_no") == 1)
        headers.merge_in(new_headers, batch_id)
        pending = quarantine.read(before=batch_id, keys=new_headers.select("file_id"))
        pending = pending.select(*batch.columns, F.lit(True).alias("waited"))
        lines = batch.unionByName(pending, allowMissingColumns=True)
        file_headers = listings.parse_file_headers(
            lines.unionByName(headers.read(), allowMissingColumns=True)
        )
        csv_lines = listings.mark_csv_lines(lines, store.read("index_base")).filter(
            "is_csv"
        )
        with materialized(listings.parse_lines(csv_lines, file_headers)) as parsed:
            # Upserting a line with a null reason removes it from the quarantine.
            quarantine.upsert(parsed.filter("reason <> 'header' OR waited"), batch_id)
            seen_columns = dict.fromkeys(
                ("first_seen", "last_seen"), F.col("fetched_at")
            )
            observations = new_securities.merge(
                listings.valid_records(parsed).withColumns(seen_columns)
            )
            unmatched = observations.join(
                store.read("stock_base"), list(SECURITY_KEY), "left_anti"
            )
            new_securities.upsert(unmatched, batch_id)

    run_available_now(
        store, new_securities.name, read_stream(store, "listing_lines"), process_batch
    )
    headers.compacted()
    quarantine.compacted()
    store.write("refused_listing_files", rejected_files(store))
    return new_securities.compacted().select(
        *SECURITY_KEY, *_VALUE_COLUMNS, "first_seen", "last_seen"
    )
