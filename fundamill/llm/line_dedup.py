"""Cross-document line deduplication, for boilerplate such as menus, notices and signatures."""

from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fundamill.errors import UsageError
from fundamill.functions.columns import array_tail
from fundamill.llm.arrays import rebatch
from fundamill.llm.bloom import MAX_FILTER_BYTES, build_duplicate_filter
from fundamill.llm.findings import attach_findings
from fundamill.llm.frames import document_key, valid_utf8_text
from fundamill.operators.skew import salted_join
from fundamill.sources.folders import materialize

# Estimate used to size the Bloom filters without scanning the texts. Does not affect the result.
_LINES_PER_DOCUMENT = 32


def _iter_line_keys(
    batch: pa.RecordBatch, min_chars: int
) -> Iterator[tuple[int, bytes, list[int]]]:
    """Yield (row index, key, line numbers) for each distinct line key in each text."""
    for row_idx, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
        line_numbers_by_key = defaultdict(list)
        # On bytes, `lower` and `strip` only affect ASCII characters.
        for line_number, line in enumerate(text.lower().split(b"\n")):
            line_numbers_by_key[line.strip()].append(line_number)
        for key, line_numbers in line_numbers_by_key.items():
            if len(key.decode()) >= min_chars:
                yield row_idx, key, line_numbers


def _hash_line_keys(entries: list[tuple[int, bytes, list[int]]]) -> np.ndarray:
    return np.array([xxh3_64_intdigest(key) for _, key, _ in entries], np.uint64).view(
        np.int64
    )


def _find_candidate_lines(
    texts: DataFrame, min_chars: int, max_filter_bytes: int
) -> DataFrame:
    """Return (`document`, `key`, `lines`) for possible duplicates; `key` is a SHA-256 digest."""

    def hash_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            yield pa.record_batch(
                {"hash": _hash_line_keys(list(_iter_line_keys(batch, min_chars)))}
            )

    hashes = texts.select("text").mapInArrow(hash_keys, "hash LONG")
    duplicate_filter = build_duplicate_filter(
        hashes, texts.count() * _LINES_PER_DOCUMENT, max_filter_bytes
    )

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            entries = list(_iter_line_keys(batch, min_chars))
            if candidates := [
                entries[i]
                for i in np.flatnonzero(
                    duplicate_filter.may_hold(_hash_line_keys(entries))
                )
            ]:
                row_indices, keys, line_numbers = zip(*candidates)
                yield pa.record_batch(
                    {
                        "document": batch["document"].take(pa.array(row_indices)),
                        "key": [sha256(key).digest() for key in keys],
                        "lines": pa.array(line_numbers, pa.list_(pa.int32())),
                    }
                )

    document_type = texts.schema["document"].dataType.simpleString()
    return texts.mapInArrow(
        select_candidates, f"document {document_type}, key BINARY, lines ARRAY<INT>"
    )


def remove_repeated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    keep_first: bool = True,
    min_chars: int = 1,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Remove lines that are duplicated across the documents in `docs(doc_id, text)`.

    Returns `doc_id`, the remaining `text`, `n_lines` and `n_dropped` for each input row.

    A line's deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. A line
    is dropped if its key has at least `min_chars` characters and occurs in at least `min_documents`
    documents. With `keep_first`, one occurrence per key is retained: the first in the document with
    the smallest id (nulls last).

    The first pass builds seen-once and seen-twice Bloom filters. The second shuffles only the
    candidate duplicates and confirms them by SHA-256. The third removes the lines.

    A null or empty text counts as one empty line, and there is no limit on text or line length.
    Rows with the same id and text count as one document and get the same result. An empty input
    produces an empty result.
    """
    if min_documents < 2:
        raise UsageError("A line is only repeated if at least two documents have it.")
    texts = docs.select(document_key(), valid_utf8_text())
    candidates = materialize(_find_candidate_lines(texts, min_chars, max_filter_bytes))
    duplicate_keys = (
        candidates.groupBy("key")
        .agg(
            F.count_distinct("document").alias("n_documents"),
            F.min("document").alias("first"),
        )
        .filter(F.col("n_documents") >= min_documents)
    )
    keeps_first_occurrence = F.lit(keep_first) & (F.col("document") == F.col("first"))
    lines_to_drop = F.when(
        keeps_first_occurrence, array_tail(F.col("lines"))
    ).otherwise(F.col("lines"))
    drops_by_document = (
        salted_join(candidates, duplicate_keys, ["key"], ["document"])
        .groupBy("document")
        .agg(F.flatten(F.collect_set(lines_to_drop)).alias("lost"))
    )
    annotated_docs = attach_findings(
        texts, drops_by_document, 4 * F.size("lost")
    ).select(
        "document.doc_id",
        F.split("text", "\n").alias("lines"),
        F.coalesce("lost", F.array()).alias("lost"),
    )
    lines_to_keep = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "lost")
    return annotated_docs.select(
        "doc_id",
        F.array_join(
            F.transform(lines_to_keep, lambda i: F.col("lines")[i]), "\n"
        ).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("lost").cast("long").alias("n_dropped"),
    )
