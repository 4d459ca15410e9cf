"""Two-pass exact deduplication using a Bloom filter.

The first pass finds candidate duplicate hashes. The second shuffles only the rows with those hashes
and compares them by SHA-256. All other rows are known to be unique and skip the shuffle.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single
space. Null texts are treated as empty, and texts are never truncated. Exactly one row is kept per
duplicate group: the one with the smallest `doc_id`, nulls last. Fully identical rows are treated
like any other duplicates. Empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundamill.llm.bloom import MAX_FILTER_BYTES, build_duplicate_filter
from fundamill.llm.findings import attach_findings
from fundamill.llm.frames import (
    document_key,
    keep_first_per_group,
    row_struct,
    text_or_empty,
)
from fundamill.operators.skew import with_group_aggregates
from fundamill.sources.folders import materialize

# Match any whitespace run except a single space, which is by far the most common and needs no change.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def _text_digest() -> Column:
    return F.unhex(
        F.sha2(F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE, " "), 256)
    ).alias("group")


def _split_unique_and_candidates(
    df: DataFrame, max_filter_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose `group` is definitely unique and the candidate duplicates."""
    short_hash = F.xxhash64("group")
    duplicate_filter = build_duplicate_filter(
        df.select(short_hash), df.count(), max_filter_bytes
    )
    is_candidate = duplicate_filter.suspects(short_hash)
    return df.filter(~is_candidate), df.filter(is_candidate)


def mark_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Label each row of `docs(doc_id, text)` with its duplicate group.

    The output columns are `doc_id`, `keep_id` (the id of the retained row), `group_size`, `kept` and
    `text_sha256`. Texts are read once; both passes run on their digests.
    """
    # The row id breaks ties between identical rows. Materializing keeps it stable across task retries.
    rank = F.struct(document_key(), F.monotonically_increasing_id().alias("number"))
    digests = materialize(docs.select(rank.alias("rank"), _text_digest()))
    unique, candidates = _split_unique_and_candidates(digests, max_filter_bytes)
    singletons = unique.withColumns(
        {"first": F.col("rank"), "group_size": F.lit(1).cast("long")}
    )
    grouped = with_group_aggregates(
        candidates, ["group"], ["rank"], first=F.min("rank"), group_size=F.count("*")
    )
    return singletons.unionByName(grouped).select(
        "rank.document.doc_id",
        F.col("first.document.doc_id").alias("keep_id"),
        "group_size",
        (F.col("rank.number") == F.col("first.number")).alias("kept"),
        F.lower(F.hex("group")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate `docs(doc_id, text, ...)`, keeping one row per normalised text.

    Each text is normalised and hashed once, and unique texts are not shuffled.
    """
    digests = materialize(docs.select(document_key(), _text_digest()))
    _, candidates = _split_unique_and_candidates(digests, max_filter_bytes)
    rows = attach_findings(
        docs.select(row_struct(), document_key()), candidates.distinct(), 32
    )
    is_unique = F.col("group").isNull()
    return keep_first_per_group(rows.filter(is_unique), rows.filter(~is_unique))
