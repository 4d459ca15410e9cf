"""Look up listing sources, and parse and audit their downloaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.operators import listings
from fundamill.plans.tables import validate_listings
from fundamill.sources.store import Store


def lookup_listing_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up each stored source name as a job would and report if it resolves to a CSV listing.

    Requested names are upper-cased but stored names are not, so this reveals sources that cannot
    be resolved by name.
    """
    sources = Store(spark, data_dir, output_dir).read("index_base")
    requests = sources.select(F.col("name").alias("request")).dropna().distinct()
    return listings.find_sources(requests, sources).select(
        "request",
        "index_id",
        "link",
        "country",
        listings.is_csv_source().alias("is_csv"),
    )


def read_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse listing files into typed security records, using each file's own header.

    Rejected files are written to `refused_listing_files` with the names of any missing columns.
    Lines that yield no record are written to `skipped_listing_lines` with the reason.
    """
    store = Store(spark, data_dir, output_dir)
    return listings.valid_records(validate_listings(store, store.read("listing_lines")))


def listing_file_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the validation status and data quality metrics of each downloaded listing file."""
    store = Store(spark, data_dir, output_dir)
    parsed = listings.parse_listings(
        store.read("listing_lines"), store.read("index_base")
    )
    is_record = F.col("reason").isNull()
    return listings.file_statuses(
        parsed,
        n_records=F.count_if(is_record),
        n_symbols=F.count_distinct(F.when(is_record, F.col("symbol"))),
        n_undated=F.count_if(is_record & F.col("date_of_listing").isNull()),
    )
