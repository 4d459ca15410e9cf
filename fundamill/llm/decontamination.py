"""Detect benchmark contamination in training documents.

Benchmark items are stored in a BM25 index over word bigrams. Every passage of every document is a
query, and all items scoring above a threshold are retrieved as candidates. A candidate is confirmed
as a leak if the surrounding text contains its question, its answer, both together or a long excerpt.
A question and answer that both appear in full count as a leak regardless of the text between them.

BM25 statistics are aggregated over all items in Spark. Executors then build the index in parts, and
each pass over the documents broadcasts as many parts as fit. Scores do not depend on how the items
are partitioned. Documents are searched map-side; only the leaks are shuffled.

Null texts are treated as empty, and documents and items are never truncated. A very short item must
match in full, and only items with no words can never match. Duplicate items count once, duplicate
documents get the same result, and ids may be null. With no items every document is clean, and an
empty document table produces an empty result.
"""

import math
import pickle
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundamill.llm.arrays import rebatch
from fundamill.llm.bm25 import Collection
from fundamill.llm.findings import attach_findings
from fundamill.llm.frames import (
    document_key,
    limit_arrow_batches,
    valid_utf8_text,
    row_struct,
    text_or_empty,
)
from fundamill.llm.item_index import LeakCriteria, ItemIndex, ItemPieces, Words
from fundamill.operators.skew import repartition_by_keys, with_group_aggregates
from fundamill.sources.folders import materialize

# Size limits for the item text in one index part, and for the built parts in one broadcast.
MAX_INDEX_BYTES = 2 << 20
MAX_BROADCAST_BYTES = 256 << 20

_LEAK_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split `benchmark(item_id, text)` into `question` and `answer`.

    The question ends at the last question mark followed by more text, or otherwise before the last
    sentence. A single-sentence item is treated as a question with an empty answer.
    """
    text = text_or_empty()
    prefixes = [
        F.regexp_substr(text, F.lit(rf"(?s)^.*{end}\s+(?=\S)"))
        for end in ("[?]", "[.!:]")
    ]
    question = F.coalesce(*prefixes, text)
    answer = F.substr(text, F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part_id, items in zip(batch["part"], batch["items"]):
            pieces = ItemPieces(items.values)
            part_stats = {
                "part": part_id.as_py(),
                "terms": pieces.terms,
                **vars(pieces.collection()),
            }
            yield pa.RecordBatch.from_pylist([part_stats])


def _build_index_parts(items: DataFrame, max_index_bytes: int) -> DataFrame:
    """Hash-partition the items and return each `part` with its serialised `index` and byte `size`."""
    text_cols = valid_utf8_text("question"), valid_utf8_text("answer")
    items = items.select(F.col("item_id").cast("long"), *text_cols).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat("question", "answer")) + 8)).first()[0]
        or 1
    )
    part_key = F.pmod(
        F.xxhash64(*items.columns), math.ceil(total_bytes / max_index_bytes)
    ).alias("part")
    parts = materialize(
        items.groupBy(part_key).agg(F.collect_list(F.struct("*")).alias("items"))
    )

    schema = "part LONG, terms ARRAY<LONG>, n_entries LONG, n_occurrences LONG, spread ARRAY<LONG>"
    part_stats = materialize(
        repartition_by_keys(parts).mapInArrow(_count_terms, schema)
    )
    n_entries, n_occurrences = part_stats.agg(
        F.sum("n_entries"), F.sum("n_occurrences")
    ).first()
    local_doc_freqs = part_stats.select(
        "part", F.inline(F.arrays_zip("terms", "spread"))
    )
    global_doc_freqs = (
        with_group_aggregates(
            local_doc_freqs, ["terms"], ["part"], overall=F.sum("spread")
        )
        .groupBy("part")
        .agg(
            F.sort_array(F.collect_list(F.struct("terms", "overall")))["overall"].alias(
                "spread"
            )
        )
    )

    def build_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part_id, part_items, doc_freqs in zip(*batch.columns):
                collection = Collection(
                    n_entries, n_occurrences, doc_freqs.values.to_numpy()
                )
                index = ItemPieces(part_items.values).index(collection)
                yield pa.record_batch(
                    {"part": [part_id], "index": [index], "size": [len(index)]}
                )

    joined = repartition_by_keys(parts, "part").join(
        global_doc_freqs.hint("merge"), "part"
    )
    return materialize(
        joined.mapInArrow(build_indexes, "part LONG, index BINARY, size LONG")
    )


def _group_for_broadcast(parts: DataFrame) -> list[DataFrame]:
    """Group index parts to fit the broadcast limit. Always returns at least one group, even if empty."""
    groups, remaining_bytes = [[]], MAX_BROADCAST_BYTES
    for part_id, size in parts.select("part", "size").collect():
        if size > remaining_bytes and groups[-1]:
            groups, remaining_bytes = [*groups, []], MAX_BROADCAST_BYTES
        groups[-1].append(part_id)
        remaining_bytes -= size
    return [parts.filter(F.col("part").isin(group)) for group in groups]


def _find_leaks(
    texts: DataFrame, parts: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    """Return (`document`, `leak`) rows for the given index parts, tokenizing each text only once."""
    index_fields = [
        pickle.loads(index) for (index,) in parts.select("index").toLocalIterator()
    ]
    broadcast_indexes = texts.sparkSession.sparkContext.broadcast(index_fields)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            words = Words.of(batch["text"])
            leaks = (
                ItemIndex(*fields).leaks(words, criteria)
                for fields in broadcast_indexes.value
            )
            if matches := list(chain.from_iterable(leaks)):
                row_indices, leaks = zip(*matches)
                documents = batch["document"].take(pa.array(row_indices))
                yield pa.record_batch(
                    {"document": documents, "leak": pa.array(leaks, _LEAK_TYPE)}
                )

    document_type = texts.schema["document"].dataType.simpleString()
    leak_type = "STRUCT<item_id: LONG, score: DOUBLE, question_overlap: DOUBLE, answer_overlap: DOUBLE>"
    leaks_df = materialize(
        texts.mapInArrow(search_batches, f"document {document_type}, leak {leak_type}")
    )
    broadcast_indexes.unpersist()
    return leaks_df


def _with_leaks(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria, max_index_bytes: int
) -> DataFrame:
    """Return each `row` of `docs` with its `document` key and its `leaks` (null if there are none)."""
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(document_key(), valid_utf8_text())
    broadcast_groups = _group_for_broadcast(_build_index_parts(items, max_index_bytes))
    leak_dfs = [_find_leaks(texts, parts, criteria) for parts in broadcast_groups]
    leaks = F.sort_array(F.collect_set("leak")).alias("leaks")
    leaks_by_document = reduce(DataFrame.union, leak_dfs).groupBy("document").agg(leaks)
    rows = docs.select(row_struct(), document_key())
    return attach_findings(rows, leaks_by_document, 48 * F.size("leaks"))


def mark_contaminated(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Report which `items(item_id, question, answer)` appear in each row of `docs(doc_id, text)`.

    The output columns are `doc_id`, `contaminated` and `leaks`. Each leak has the `item_id`, its best
    BM25 `score`, and `question_overlap` and `answer_overlap`, each null if that text has no words.
    """
    return _with_leaks(docs, items, criteria, max_index_bytes).select(
        "document.doc_id",
        F.col("leaks").isNotNull().alias("contaminated"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return the rows of `docs(doc_id, text, ...)` that contain none of the benchmark `items`."""
    docs_with_leaks = _with_leaks(docs, items, criteria, max_index_bytes)
    return docs_with_leaks.filter(F.col("leaks").isNull()).select("row.*")
