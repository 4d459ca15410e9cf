import math
import re
from collections import Counter, defaultdict

import pytest

from fundamill.errors import UsageError
from fundamill.llm import ranked_search
from fundamill.llm.ranked_search import PartitionConfig, BM25Scoring, rank_documents
from tests.helpers import create_dataframe, sorted_rows
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS = [(n, f"the {generate_text(n, 3 + n % 40)}") for n in range(150)]
DOCUMENTS += [(300 - n, "tied twins") for n in range(30)] + [(None, "tied twins")]
DOCUMENTS += [
    (400, None),
    (401, ""),
    (402, "?!"),
    (403, generate_text(7, 100_000)),
    (None, "lonely"),
]
DOCUMENTS += [(404, "Twice_seen É1"), (404, "Twice_seen É1"), (405, "é1\xa0x lonely")]
ITEMS = [(n, f"The {generate_text(1000 + n, 1 + n)}") for n in range(9)]
ITEMS += [
    (20, "tied TIED"),
    (21, None),
    (22, "unheard"),
    (23, "seen, É1"),
    (None, "lonely"),
]
ITEMS += [(24, "twice"), (24, "twice"), (24, "lonely"), (25, generate_text(8, 5000))]


def items(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, rows, "item_id BIGINT, text STRING")
    )


def terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_bm25(top_k: int, k1: int, b: int) -> list[tuple]:
    term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in DOCUMENTS if terms(text)
    ]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    total_terms = sum(tf.total() for _, tf in term_freqs)
    terms_by_item = defaultdict(set)
    for item_id, text in ITEMS:
        terms_by_item[item_id].update(terms(text))

    def score(tf: Counter, query_terms: set) -> int:
        length_norm = 100 - b + b * tf.total() * len(term_freqs) // total_terms
        return sum(
            math.floor(
                1000 * math.log((2 * len(term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term in query_terms & tf.keys()
        )

    rows = []
    for item_id, query_terms in terms_by_item.items():
        scores = sorted(
            (-score(tf, query_terms), doc_id is None, doc_id)
            for doc_id, tf in term_freqs
        )[:top_k]
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(scores, 1)
            if neg_score
        ]
    return sort_rows(rows)


def test_ranking_matches_brute_force_bm25(spark):
    ranked_df = rank_documents(documents(spark, DOCUMENTS), items(spark, ITEMS))
    assert [dtype for _, dtype in ranked_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert (
        ranked_df._jdf.queryExecution().executedPlan().toString().count("CoGroups") == 3
    )
    actual = sorted_rows(ranked_df)
    assert actual == brute_force_bm25(10, 8, 90)
    assert [row[2] for row in actual if row[0] == 20] == list(range(271, 281))


@pytest.mark.parametrize(
    "layout", [PartitionConfig((0.01, 0.1, 0.5), 4, 40_000), PartitionConfig((), 100)]
)
def test_ranking_is_independent_of_partitioning(
    spark, many_partitions, monkeypatch, layout
):
    monkeypatch.setattr(ranked_search, "MAX_BROADCAST_BYTES", 0)
    docs_df = documents(spark, DOCUMENTS)
    items_df = items(spark, ITEMS)
    ranked_df = rank_documents(docs_df, items_df, 40, BM25Scoring(12, 75), layout)
    assert sorted_rows(ranked_df) == brute_force_bm25(40, 12, 75)


@pytest.mark.parametrize(
    ("rows", "asked"), [([], ITEMS), ([(1, None)], ITEMS), ([(1, "a")], [])]
)
def test_returns_no_rows_without_documents_terms_or_queries(spark, rows, asked):
    assert rank_documents(documents(spark, rows), items(spark, asked)).collect() == []


@pytest.mark.parametrize(
    ("kind", "values"),
    [(BM25Scoring, (-1, 90)), (BM25Scoring, (8, 101)), (PartitionConfig, ((), 0))],
)
def test_rejects_invalid_config(kind, values):
    with pytest.raises(UsageError):
        kind(*values)
