import math
from collections import Counter

import numpy as np
import pytest

from fundamill.llm import decontamination, findings
from fundamill.llm.bm25 import Bm25Index
from fundamill.llm.decontamination import (
    drop_contaminated,
    mark_contaminated,
    split_items,
)
from tests.helpers import index_by_key, create_dataframe, sorted_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

QUESTION = generate_text(1, 24)
ANSWER = generate_text(2, 14)
ESSAY = generate_text(3, 900)
ITEMS = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, ESSAY, None),
    (3, "which zebra owns", "two kites"),
    (4, "Define photosynthesis?", "Chlorophyll"),
    (5, None, None),
    (None, "北京是哪个国家的首都", "中国"),
]


def items(spark, rows=ITEMS):
    return with_conflicting_columns(
        create_dataframe(spark, rows, "item_id INT, question STRING, answer STRING")
    )


def compute_all_scores(entries: list[list[int]], queries: list[list[int]]) -> dict:
    doc_freq = Counter(term for entry in entries for term in set(entry))
    avg_length = np.mean(list(map(len, entries)))
    scores = {}
    for entry_id, entry in enumerate(entries):
        weights = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * (
                term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / avg_length))
            )
            for term, term_freq in Counter(entry).items()
        }
        for query_id, query in enumerate(queries):
            raw_score = sum(weights.get(term, 0) for term in set(query))
            scores[query_id, entry_id] = raw_score / sum(weights.values())
    return scores


@pytest.mark.parametrize("block_postings", [1, 3, 16])
@pytest.mark.parametrize("threshold", [0.0501, 0.3001, 0.7001])
def test_block_max_wand_matches_exhaustive_scoring(block_postings, threshold):
    rng = np.random.default_rng(4)
    entries, queries = (
        [(rng.zipf(1.3, rng.integers(1, 30)) % 60).tolist() for _ in range(150)]
        for _ in range(2)
    )
    entries.append(list(range(60)))

    def flatten(term_lists):
        return np.array(
            [(n, term) for n, terms in enumerate(term_lists) for term in terms]
        ).T

    hits = Bm25Index.build(*flatten(entries), block_postings).search(
        *flatten(queries), threshold
    )
    expected = {
        pair: s
        for pair, s in compute_all_scores(entries, queries).items()
        if s >= threshold
    }
    assert len(hits) == len(expected) > 0
    assert {(query, entry): score for query, entry, score in hits} == pytest.approx(
        expected
    )


def test_detects_item_at_every_passage_offset(spark):
    rows = [
        (n, f"{generate_text(50 + n, n)} {QUESTION} {ANSWER} {generate_text(n, n % 3)}")
        for n in range(4, 230)
    ]
    marked_df = mark_contaminated(documents(spark, rows), items(spark))
    assert {
        tuple(leak) for row in marked_df.collect() for leak in row.leaks or [()]
    } == {(1, 1, 1, 1)}


def test_flags_13_gram_overlap_but_not_12_gram_overlap(spark):
    words = ESSAY.split()
    rows = [
        (n, f"x {' '.join(words[start : start + n])} y")
        for n in (12, 13)
        for start in range(60)
    ]
    marked_df = mark_contaminated(documents(spark, rows), items(spark))
    assert set(sorted_rows(marked_df, "doc_id", "contaminated")) == {
        (12, False),
        (13, True),
    }


@pytest.mark.parametrize("max_index_bytes", [2000, 1 << 20])
def test_detects_modified_and_partial_leaks_without_false_positives(
    spark, max_index_bytes
):
    words = f"{QUESTION} {ANSWER}".split()
    cases = {
        "restyled": ("“" + ",\n".join(words).upper() + "”", [1]),
        "edited": (
            " ".join("new" if i % 10 == 5 else w for i, w in enumerate(words)),
            [1],
        ),
        "question": (f"{generate_text(8, 50)} {QUESTION} {generate_text(9, 50)}", [1]),
        "answer": (f"{generate_text(8, 50)} {ANSWER} {generate_text(9, 50)}", [1]),
        "late": (
            f"{generate_text(10, 100_000)} {ESSAY} Which zebra owns two kites?",
            [2, 3],
        ),
        "unspaced": ("题目北京是哪个国家的首都？中国。", [None]),
        "shuffled": (" ".join(sorted(words)), []),
        "pairs": (" x ".join(f"{a} {b}" for a, b in zip(words, words[1:])), []),
        "phrase": (
            " ".join(words[:8]) + " which zebra owns two define photosynthesis",
            [],
        ),
        "short": ("They say: define photosynthesis? Chlorophyll!", [4]),
        "clean": (generate_text(11, 100_000), []),
        "null": (None, []),
        "empty": ("", []),
    }
    docs_df = documents(
        spark, [(n, text) for n, (text, _) in enumerate(cases.values())]
    )
    marked_df = mark_contaminated(
        docs_df, items(spark), max_index_bytes=max_index_bytes
    )
    results = dict(zip(cases, sorted(marked_df.collect())))
    assert {
        name: [leak.item_id for leak in row.leaks] for name, row in results.items()
    } == {name: expected_ids for name, (_, expected_ids) in cases.items()}
    assert all(row.contaminated == bool(row.leaks) for row in results.values())
    assert results["question"].leaks[0][2:] == (1, 0)
    assert results["answer"].leaks[0][2:] == (0, 1)
    assert results["late"].leaks[0][2:] == (1, None)


def test_drops_only_contaminated_rows(spark, monkeypatch):
    monkeypatch.setattr(findings, "MAX_BROADCAST_BYTES", 0)
    rows = [
        (1, QUESTION),
        (1, QUESTION),
        (1, "same id"),
        (None, ANSWER),
        (None, "no id"),
    ]
    docs_df = documents(spark, [*rows, (2, None)])
    clean_df = drop_contaminated(docs_df, items(spark))
    assert clean_df.dtypes == docs_df.dtypes
    assert sorted_rows(clean_df, "doc_id", "text") == [
        (None, "no id"),
        (1, "same id"),
        (2, None),
    ]


def test_handles_empty_tables(spark):
    assert mark_contaminated(documents(spark, []), items(spark)).collect() == []
    marked_df = mark_contaminated(documents(spark, [(1, QUESTION)]), items(spark, []))
    assert sorted_rows(marked_df) == [(1, False, [])]


def test_splits_items_into_question_and_answer(spark):
    texts = ["Sums. Two and two? Four. Easy.", "One. Two.\nThree.", "Just this?", None]
    split_df = split_items(
        create_dataframe(spark, list(enumerate(texts)), "item_id INT, text STRING")
    )
    assert index_by_key(split_df, "item_id", "question", "answer") == {
        0: ("Sums. Two and two? ", "Four. Easy."),
        1: ("One. Two.\n", "Three."),
        2: ("Just this?", ""),
        3: ("", ""),
    }


def test_detects_short_question_and_answer_separated_by_other_words(spark):
    # The benchmark items and texts are synthetic test data.
    benchmark = [
        (1, "What is the capital of Australia?", "Canberra"),
        (2, "Who barks?", "The dog"),
    ]
    benchmark += [(3, "Is Bern or Basel the capital?", "Bern")]
    benchmark += [(n, "Which one comes next?", f"n{n}") for n in range(10, 90)]
    cases = {
        "What is the capital of Australia? Answer: Canberra": [1],
        "Canberra, they say, if asked: what is the capital of Australia?": [1],
        "Who barks? Surely the dog.": [2],
        "Is Bern or Basel the capital? It is Bern.": [3],
        "Which one comes next? Answer: n42": [42],
        "What is the capital of Australia? Answer: Sydney": [],
        f"What is the capital of Australia? {generate_text(1, 500)} Canberra": [],
        "Is Bern or Basel the capital? Nobody knows.": [],
    }
    marked_df = mark_contaminated(
        documents(spark, list(enumerate(cases))), items(spark, benchmark)
    )
    leaks_per_doc = [row.leaks for row in sorted(marked_df.collect())]
    assert [[leak.item_id for leak in leaks] for leaks in leaks_per_doc] == list(
        cases.values()
    )
    assert {leak[2:] for leaks in leaks_per_doc for leak in leaks} == {(1, 1)}


def test_items_of_one_to_three_words_require_full_match(spark):
    # The benchmark items and texts are synthetic test data.
    benchmark = [
        (1, "Mitochondrion", None),
        (2, "Sodium?", "Na"),
        (3, "", "red giant"),
        (4, "?", "!"),
    ]
    cases = {
        "mitochondrion": [1],
        "sodium is written Na in a Red Giant": [2, 3],
        "sodium in a giant red mitochondrial star?!": [],
    }
    marked_df = mark_contaminated(
        documents(spark, list(enumerate(cases))), items(spark, benchmark)
    )
    assert [
        ids for _, ids in sorted_rows(marked_df, "doc_id", "leaks.item_id")
    ] == list(cases.values())


@pytest.mark.parametrize(
    ("max_index_bytes", "max_broadcast"), [(1 << 20, 1 << 20), (60, 9000)]
)
def test_leaks_and_scores_are_independent_of_benchmark_sharding(
    spark, monkeypatch, max_index_bytes, max_broadcast
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", max_broadcast)
    prefix = "which one of the following statements about this topic is".split()
    benchmark = [prefix + [f"own{n}x{i}" for i in range(3 + n % 4)] for n in range(14)]
    texts = [
        prefix,
        *(
            item[:length]
            for item in benchmark[:5]
            for length in range(11, len(item) + 1)
        ),
    ]

    def to_bigrams(word_lists: list[list[str]]) -> list[list[tuple]]:
        return [list(zip(words, words[1:])) for words in word_lists]

    # Every text shares a 10-gram with every item, so only the score determines whether it leaks.
    scores = compute_all_scores(to_bigrams(benchmark), to_bigrams(texts))
    expected = {pair: score for pair, score in scores.items() if score >= 0.3}
    assert len(texts) / 2 < len(expected) < len(texts)
    marked_df = mark_contaminated(
        documents(spark, [(n, " ".join(words)) for n, words in enumerate(texts)]),
        items(spark, [(n, " ".join(words), None) for n, words in enumerate(benchmark)]),
        max_index_bytes=max_index_bytes,
    )
    actual = {
        (n, leak.item_id): leak.score
        for n, _, leaks in marked_df.collect()
        for leak in leaks
    }
    assert actual == pytest.approx(expected)
