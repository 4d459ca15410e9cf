"""Extract endpoints from downloaded lists and deduplicate them by host."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.errors import UsageError
from fundamill.functions import addresses
from fundamill.operators import endpoints
from fundamill.operators.keyed import first_per_key
from fundamill.operators.skew import salted_join
from fundamill.sources.folders import materialize
from fundamill.sources.store import Store
from fundamill.sources.text_files import read_list_entries

# Protocols supported for endpoint probes.
PROBED_PROTOCOLS = ("http", "https", "socks4", "socks5")


def read_endpoint_mentions(store: Store, protocol: str | None = None) -> DataFrame:
    """Read every endpoint occurrence in the downloads, optionally filtering sources by protocol."""
    sources_df = store.read("endpoint_sources")
    if protocol is not None:
        sources_df = sources_df.filter(endpoints.matches_protocol(protocol))
        if sources_df.isEmpty():
            raise UsageError(
                f"No source publishes endpoints for the protocol {protocol!r}."
            )
    return endpoints.mentions(store.read("endpoint_lists"), sources_df)


def extract_endpoints(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: str | None = None,
) -> DataFrame:
    """Extract every address, with its port if it has one, from the text and HTML downloads."""
    mentions_df = read_endpoint_mentions(Store(spark, data_dir, output_dir), protocol)
    return mentions_df.select("list_id", "pos", "source_id", "endpoint")


def validate_endpoint_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each line of the plain-text downloads as an endpoint.

    Writes well-formed lines as text to `valid_endpoint_lines`, and the rest to
    `invalid_endpoint_lines`.
    """
    store = Store(spark, data_dir, output_dir)
    sources_df = store.read("endpoint_sources").filter(F.col("layout") == "text")
    line = F.col("line")
    checks = {
        "is_valid": addresses.is_endpoint(line),
        "in_range": addresses.is_valid_endpoint(line),
    }
    lines_df = endpoints.extract_list_lines(store.read("endpoint_lists"), sources_df)
    lines_df = materialize(lines_df.withColumns(checks))
    store.write_lines(
        "valid_endpoint_lines", lines_df.filter("is_valid").select("line")
    )
    store.write("invalid_endpoint_lines", lines_df.filter("NOT is_valid").drop(*checks))
    return lines_df


def endpoint_inventory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: str | None = None,
) -> DataFrame:
    """Deduplicate the well-formed endpoints in all downloads by host, keeping the first listed.

    Overwrites the text list `endpoints` and reports its row count in `inventory_counts`.
    """
    store = Store(spark, data_dir, output_dir)
    first_mention = F.min_by(
        F.struct("endpoint", "source_id"), F.struct(*endpoints.MENTION_ORDER)
    )
    inventory_df = materialize(
        read_endpoint_mentions(store, protocol)
        .filter(addresses.is_endpoint(F.col("endpoint")))
        .groupBy("host")
        .agg(first_mention.alias("first"), F.count("*").alias("n_mentions"))
        .select("host", "first.*", "n_mentions")
    )
    store.write_lines("endpoints", inventory_df.select("endpoint"))
    store.report("inventory_counts", n_endpoints=inventory_df.count())
    return inventory_df


def refresh_working_endpoints(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: str = "http",
) -> DataFrame:
    """Publish one working endpoint per host: the first listed whose latest probe succeeded.

    Candidates are written to the text list `candidate_endpoints`, the prober's input, and read back
    from it. The result overwrites the text list `working_endpoints`, so that list never contains an
    unchecked entry. Row counts for each step are reported in `working_endpoint_counts`.
    """
    store = Store(spark, data_dir, output_dir)
    order_by = endpoints.MENTION_ORDER
    candidates_df = materialize(
        first_per_key(read_endpoint_mentions(store, protocol), ["endpoint"], order_by)
    )
    candidate_lines_df = store.write_lines(
        "candidate_endpoints", candidates_df.select("endpoint")
    )
    working_df = materialize(
        candidate_lines_df.filter(addresses.is_endpoint(F.col("line")))
        .toDF("endpoint")
        .join(
            endpoints.working_endpoints(store.read("endpoint_probes"), protocol),
            "endpoint",
        )
        .join(candidates_df, "endpoint")
    )
    per_host_df = first_per_key(working_df, ["host"], order_by)
    published_df = store.write_lines(
        "working_endpoints", per_host_df.select("endpoint")
    )
    store.report(
        "working_endpoint_counts",
        n_candidates=candidates_df.count(),
        n_working=working_df.count(),
        n_hosts=published_df.count(),
    )
    return per_host_df.select("host", "endpoint", "probed_at", "time_taken")


def check_endpoint_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    files: str,
    protocol: str = "http",
) -> DataFrame:
    """Check a user-supplied list against recorded probes; return each host's first working endpoint.

    A line passes if it is exactly an endpoint, with no surrounding whitespace, and its latest probe
    succeeded. Overwrites the text list `checked_endpoints` with all passing lines in input order,
    and reports row counts for each step in `checked_endpoint_counts`.
    """
    if protocol.lower() not in PROBED_PROTOCOLS:
        raise UsageError(f"The protocol must be one of {', '.join(PROBED_PROTOCOLS)}.")
    store = Store(spark, data_dir, output_dir)
    lines_df = read_list_entries(spark, files).withColumnRenamed("line", "endpoint")
    valid_df = lines_df.filter(addresses.is_endpoint(F.col("endpoint")))
    successful_probes_df = endpoints.working_endpoints(
        store.read("endpoint_probes"), protocol.lower()
    )
    working_df = materialize(
        salted_join(
            valid_df, successful_probes_df.select("endpoint"), ["endpoint"], ["line_no"]
        )
    )
    store.write_lines(
        "checked_endpoints", working_df.orderBy("line_no").select("endpoint")
    )
    per_host_df = working_df.groupBy(
        addresses.extract_host(F.col("endpoint")).alias("host")
    ).agg(
        F.min_by("endpoint", "line_no").alias("endpoint"),
        F.min("line_no").alias("line_no"),
        F.count("*").alias("n_working"),
    )
    counts = {
        "n_lines": lines_df.count(),
        "n_working": working_df.count(),
        "n_hosts": per_host_df.count(),
    }
    store.report("checked_endpoint_counts", **counts)
    return per_host_df
