"""Operators for the fetch log, which has one row per request to the company site."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundamill.functions import urls
from fundamill.operators.keyed import last_per_key, bloom_semi_join
from fundamill.operators.skew import salted_join

# Responses are ordered by fetch time, not ingestion time; the id breaks ties.
FETCH_ORDER = ("fetched_at", "response_id")


def is_ok() -> Column:
    """Return whether the HTTP status is 200; false if there was no response."""
    return F.col("status").eqNullSafe(200)


def newest(responses: DataFrame, keys: Sequence[str] = ("url",)) -> DataFrame:
    """Return the latest response per key (the URL by default), regardless of status."""
    return last_per_key(responses, keys, FETCH_ORDER)


def latest_response_candidates(
    responses: DataFrame, filter_keys: DataFrame | None
) -> DataFrame:
    """Return each URL's latest response, optionally filtered, plus Bloom filter false positives.

    Bodies are never sorted or shuffled.
    """
    columns = dict.fromkeys(
        ["url", *(filter_keys.columns if filter_keys else []), *FETCH_ORDER]
    )
    latest = newest(responses.select(*columns))
    if filter_keys:
        latest = latest.join(filter_keys, filter_keys.columns, "left_semi")
    return bloom_semi_join(responses, latest.select("response_id"))


def get_latest_pages(
    responses: DataFrame, filter_keys: DataFrame | None = None
) -> DataFrame:
    """Return the latest response per URL, optionally semi-joined to `filter_keys`.

    Like `newest`, but optimised for large bodies. Candidates are selected by URL, time and id, and
    only their bodies are shuffled, which deduplicates them and spreads them across parsing tasks.
    """
    latest = newest(latest_response_candidates(responses, filter_keys))
    if filter_keys:
        latest = latest.join(filter_keys, filter_keys.columns, "left_semi")
    return latest.select(*responses.columns)


def company_responses(responses: DataFrame) -> DataFrame:
    """Return the responses for company page URLs."""
    return responses.filter(urls.is_company_page(F.col("url")))


def company_pages(responses: DataFrame) -> DataFrame:
    """Return all successfully fetched company pages, including older versions."""
    return company_responses(responses).filter(is_ok())


def _digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("body", F.lit("")), 256)).alias("digest")


def response_digests(responses: DataFrame) -> DataFrame:
    """Return distinct responses with a `digest` in place of the body. Null bodies hash as empty."""
    return responses.select("url", *FETCH_ORDER, _digest()).distinct()


def distinct_bodies(responses: DataFrame) -> DataFrame:
    """Return each distinct `body` with its `digest`."""
    return responses.select(_digest(), "body").dropDuplicates(["digest"])


def latest_per_url_and_body(responses: DataFrame) -> DataFrame:
    """Return the latest response per URL and distinct body, with the body's `digest`."""
    return newest(responses.select("*", _digest()), ["url", "digest"])


def with_body_results(
    fetches: DataFrame, responses: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join rows from `response_digests` to the columns that `parse` derives from their `body`.

    Most refetches return an unchanged page, so each distinct body is parsed only once.
    """
    results = parse(distinct_bodies(responses)).drop("body")
    return salted_join(fetches, results.hint("merge"), ["digest"], ["response_id"])


def with_symbol_and_variant(responses: DataFrame) -> DataFrame:
    """Return responses whose URL identifies a company, adding its `symbol` and page `variant`."""
    address = urls.page_address(F.col("url"))
    parsed = company_responses(responses).withColumn("_address", address)
    return parsed.filter(F.col("_address").isNotNull()).select(
        *responses.columns, "_address.*"
    )
