"""Downloaded `host:port` lists and the probe results for their endpoints."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundamill.functions import addresses, pages
from fundamill.functions.clock import time_bucket_index
from fundamill.functions.text import strip, remove_substrings
from fundamill.operators.keyed import last_per_key

MENTION_ORDER = ("source_id", "list_id", "pos")
PROBE_ORDER = ("probed_at", "probe_id")

# Generic protocol names that also match their versioned variants.
PROTOCOL_FAMILIES = {"socks": ("socks", "socks4", "socks5")}


def matches_protocol(protocol: str) -> Column:
    """Return whether the `protocol` column matches this protocol or one of its versions."""
    return F.col("protocol").isin(*PROTOCOL_FAMILIES.get(protocol, (protocol,)))


def downloads(lists: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the sources' successful downloads, deduplicated, with each source's `layout`."""
    # Sources are a small configured list of publishers, so they are safe to broadcast.
    layouts = F.broadcast(sources.select("source_id", "layout"))
    return (
        lists.filter("body IS NOT NULL")
        .join(layouts, "source_id")
        .dropDuplicates(["list_id"])
    )


def _table_as_text(html: Column) -> Column:
    """Convert a publisher's HTML table to distinct `host:port` lines, in order of appearance."""
    pairs = F.filter(
        pages.extract_endpoint_rows(html), lambda cells: F.size(cells) == 2
    )
    lines = F.transform(
        pairs, lambda cells: remove_substrings(F.array_join(cells, ":"), "&nbsp;")
    )
    return F.array_join(F.array_distinct(lines), "\n")


def mentions(lists: DataFrame, sources: DataFrame) -> DataFrame:
    """Extract every `endpoint` from each download, with its 1-based `pos` and its `host`."""
    pages.limit_arrow_batches(lists.sparkSession)
    is_table = F.col("layout") == "table"
    body = F.col("body")
    text = F.when(is_table, _table_as_text(F.when(is_table, body))).otherwise(body)
    endpoints = F.posexplode(addresses.find_endpoints(text)).alias("pos", "endpoint")
    return (
        downloads(lists, sources)
        .select("source_id", "list_id", "fetched_at", endpoints)
        .withColumns(
            {"pos": F.col("pos") + 1, "host": addresses.extract_host(F.col("endpoint"))}
        )
    )


def extract_list_lines(lists: DataFrame, sources: DataFrame) -> DataFrame:
    """Split downloads into stripped, non-blank lines, keeping the original line numbers."""
    lines = F.posexplode(F.split("body", "\n")).alias("line_no", "line")
    return (
        downloads(lists, sources)
        .select("list_id", lines)
        .withColumns({"line_no": F.col("line_no") + 1, "line": strip(F.col("line"))})
        .filter(F.col("line") != "")
    )


def working_endpoints(probes: DataFrame, protocol: str) -> DataFrame:
    """Return each endpoint's latest probe for a protocol, if that probe succeeded."""
    return last_per_key(
        probes.filter(matches_protocol(protocol)), ["endpoint"], PROBE_ORDER
    ).filter("ok")


def with_next_probe(
    offers: DataFrame, probes: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Add `ok` from the first probe of each offer's `endpoint` at or after its `fetched_at`.

    `ok` is null if there is no probe within `tolerance`. This forward as-of join avoids building
    offer-probe pairs by windowing over the union of both inputs per endpoint and time bucket. Each
    probe is replicated to the previous bucket, since an offer looks at most one bucket ahead.
    """
    bucket = time_bucket_index(F.col("at"), tolerance)
    offer_events = offers.select(
        "endpoint",
        F.col("fetched_at").alias("at"),
        F.struct(*offers.columns).alias("offer"),
    ).withColumn("slot", bucket)
    probe_events = probes.select(
        "endpoint",
        F.col("probed_at").alias("at"),
        F.struct(*PROBE_ORDER, "ok").alias("probe"),
    ).distinct()
    probe_events = probe_events.withColumn(
        "slot", F.explode(F.array(bucket - 1, bucket))
    )
    lookahead_window = (
        Window.partitionBy("endpoint", "slot")
        .orderBy(F.desc("at"), F.desc_nulls_last("probe"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_within_tolerance = F.col("next.probed_at") <= F.col("at") + F.lit(tolerance)
    return (
        offer_events.unionByName(probe_events, allowMissingColumns=True)
        .withColumn("next", F.last("probe", ignorenulls=True).over(lookahead_window))
        .filter(F.col("offer").isNotNull())
        .select("offer.*", F.when(is_within_tolerance, F.col("next.ok")).alias("ok"))
    )
