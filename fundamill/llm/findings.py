"""Join findings for a subset of documents back to the source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundamill.llm.bloom import build_membership_filter
from fundamill.sources.folders import materialize

MAX_BROADCAST_BYTES = 32 << 20

_ROW_BYTES = 96


def attach_findings(
    rows: DataFrame, findings: DataFrame, extra_bytes: Column | int = 0
) -> DataFrame:
    """Left join `findings` to `rows` on `document`, avoiding a shuffle of unmatched rows.

    The findings are materialized and their size is estimated; `extra_bytes` is the size of a row's
    arrays. If small enough, they are broadcast. Otherwise a bounded-size Bloom filter selects the
    rows that may match, and only those are shuffled for the join.
    """
    findings = materialize(findings)
    n_findings, estimated_bytes = findings.agg(
        F.count("*"), F.sum(F.lit(_ROW_BYTES) + extra_bytes)
    ).first()
    if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(findings), "document", "left")
    key_hash = F.xxhash64("document")
    may_match = build_membership_filter(findings.select(key_hash), n_findings).suspects(
        key_hash
    )
    joined = rows.filter(may_match).join(findings.hint("merge"), "document", "left")
    return joined.unionByName(rows.filter(~may_match), allowMissingColumns=True)
