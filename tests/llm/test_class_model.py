import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundamill.llm import word_classes
from fundamill.llm.class_model import ClassModel, score_documents
from fundamill.llm.exchange import (
    count_class_bigrams,
    run_exchange_clustering,
    log_likelihood,
)
from tests.helpers import index_by_key, sorted_rows
from tests.llm.corpus import documents, sort_rows, generate_text

NEGATIVE_ID = "doc_id < 0"


def generate_sentences(seed: int, n_sentences: int) -> str:
    """Generate text that cycles through three word classes in a fixed order."""
    rng = random.Random(seed)
    return " ".join(
        f"{prefix}{int(rng.paretovariate(0.8)) % 30}" for prefix in "abc" * n_sentences
    )


def test_exchange_clustering_reaches_local_optimum():
    bigrams = np.random.default_rng(1).poisson(0.8, (14, 14)) ** 3.0
    initial_classes = np.array([*np.arange(13) % 4, 4])
    classes = run_exchange_clustering(bigrams, initial_classes, n_open=4)
    final_log_likelihood = log_likelihood(count_class_bigrams(bigrams, classes, 5))
    assert final_log_likelihood > log_likelihood(
        count_class_bigrams(bigrams, initial_classes, 5)
    )
    assert np.flatnonzero(classes == 4).tolist() == [13]
    for word, target_class in np.ndindex(13, 4):
        reassigned = np.where(np.arange(14) == word, target_class, classes)
        assert (
            log_likelihood(count_class_bigrams(bigrams, reassigned, 5))
            <= final_log_likelihood + 1e-6
        )


def test_counts_and_base_score_match_reference_unigram_model(spark):
    rows = [(n, generate_text(n + 9, 40)) for n in range(-3, 20)]
    rows += [
        (30, None),
        (31, " \n"),
        (-9, ""),
        (None, "KA\tÉ\xa0é "),
        (32, "to"),
        (32, "to"),
    ]
    rows += [(33, generate_text(5, 100_000)), (-8, "never seen ka")]

    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(
        token for n, text in rows if (n or 0) >= 0 for token in tokenize(text)
    )
    denominator = counts.total() + len(counts) + 1
    scored_df = score_documents(
        documents(spark, rows), F.expr(NEGATIVE_ID), 4, 20, block_bytes=900
    )
    expected_rows = sort_rows(
        (
            doc_id,
            (doc_id or 0) < 0,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            counts.total(),
            sum(
                math.log10((counts[token] + 1) / denominator)
                for token in tokenize(text)
            ),
        )
        for doc_id, text in rows
    )
    for row, expected in zip(sorted_rows(scored_df), expected_rows, strict=True):
        assert row[:6] == pytest.approx(expected)
        assert row[7] == pytest.approx(10 ** (-row[6] / row[2])) and row[7] > 1


def test_classes_capture_word_order_including_rare_words_regardless_of_block_size(
    spark,
):
    typical_text = generate_sentences(99, 100)
    rare_text = "a21 b22 c23 " * 20
    rows = [(n, generate_sentences(n, 100)) for n in range(40)]
    for doc_id, text in ((-1, typical_text), (-3, rare_text)):
        rows += [(doc_id, text), (doc_id - 1, " ".join(reversed(text.split())))]
    single_block_df, multi_block_df = (
        score_documents(
            documents(spark, rows, n_partitions),
            F.expr(NEGATIVE_ID),
            3,
            12,
            block_bytes,
        )
        for n_partitions, block_bytes in ((1, 1 << 20), (4, 1000))
    )
    scores = index_by_key(single_block_df, "doc_id", "score")
    assert scores == pytest.approx(index_by_key(multi_block_df, "doc_id", "score"))
    # Predicting which of the three classes comes next gains up to log10(3) = 0.48 per token.
    assert (
        scores[-1] - index_by_key(single_block_df, "doc_id", "base_score")[-1]
        > 0.4 * 300
    )
    assert scores[-1] > scores[-2] + 300 and scores[-3] > scores[-4] + 60


def test_text_probabilities_sum_to_at_most_one(spark):
    training_rows = [
        (n, text)
        for n, text in enumerate(["a", "a b", "b", "", "a a", "b c"] * 9 + ["d"])
    ]
    texts = [""]
    for n_words in range(4):
        texts += [
            f"{text} {word}"
            for text in texts
            if len(text) == 2 * n_words
            for word in "abcd?"
        ]
    rows = training_rows + [(-1 - n, text) for n, text in enumerate(texts)]
    scored_df = score_documents(documents(spark, rows), F.expr(NEGATIVE_ID), 2).filter(
        "held_out"
    )
    assert 0.85 < sum(10**row.score for row in scored_df.collect()) <= 1


def test_handles_empty_training_set(spark):
    assert score_documents(documents(spark, []), F.lit(False)).collect() == []
    [row] = score_documents(documents(spark, [(1, "a b")]), F.lit(True)).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0) and -math.inf < row.score < 0


def _flatten_tokens(rows: list[tuple]) -> list[str]:
    return [token for _, text in rows for token in (*text.split(), "")]


def _count_class_bigrams(
    tokens: list[str], classes: dict, n_classes: int
) -> np.ndarray:
    class_bigrams = np.zeros((n_classes, n_classes))
    for prev_token, token in zip(["", *tokens], tokens):
        class_bigrams[
            classes.get(prev_token, n_classes - 1), classes.get(token, n_classes - 1)
        ] += 1
    return class_bigrams


def _reference_exchange_clustering(
    tokens: list[str], n_classes: int, n_seeds: int
) -> tuple[dict, int]:
    """Reassign all words until a step gains at most 1%; return the best classes and step count."""
    counts = Counter(filter(None, tokens))
    total_classes = n_classes + 2
    seeds = [*sorted(counts, key=lambda word: (-counts[word], word))[:n_seeds], ""]
    bigrams = _count_class_bigrams(
        tokens, {word: n for n, word in enumerate(seeds)}, n_seeds + 2
    )
    initial_classes = np.array(
        [*np.arange(n_seeds) % n_classes, n_classes, total_classes - 1]
    )
    classes = dict(
        zip(seeds, run_exchange_clustering(bigrams, initial_classes, n_classes))
    )
    results = []
    while len(results) < 2 or math.exp(results[-2][0] - results[-1][0]) < 0.99:
        contexts = {word: np.zeros(2 * total_classes) for word in tokens}
        for prev_token, token, next_token in zip(["", *tokens], tokens, tokens[1:]):
            contexts[token][classes.get(prev_token, total_classes - 1)] += 1
            contexts[token][
                classes.get(next_token, total_classes - 1) + total_classes
            ] += 1
        class_bigrams = _count_class_bigrams(tokens, classes, total_classes)
        best_classes = word_classes.best_classes(
            np.array(list(contexts.values())), class_bigrams
        )
        classes = dict(zip(contexts, best_classes.tolist())) | {"": n_classes}
        results.append(
            (
                log_likelihood(_count_class_bigrams(tokens, classes, total_classes))
                / len(tokens),
                classes,
            )
        )
    return max(results, key=lambda result: result[0])[1], len(results)


def test_classes_and_scores_match_reference_class_bigram_model(spark, monkeypatch):
    monkeypatch.setattr(word_classes, "WORDS_PER_SHARD", 25)
    # None of the x, y and z words are seeds, so separating them takes multiple iterations.
    abc_to_xyz = str.maketrans("abc", "xyz")
    rows = [(n, generate_sentences(n, 60)) for n in range(12)] + [
        (20, "tied1 tied2"),
        (21, "tied2 tied1"),
    ]
    rows += [
        (
            n,
            f"{generate_sentences(n, 1)} {generate_sentences(n, 2).translate(abc_to_xyz)}",
        )
        for n in range(30, 70)
    ]
    held_out = [
        (-1, generate_sentences(99, 20)),
        (-2, "unheard a1 x1 unheard"),
        (-3, ""),
    ]
    docs_df = documents(spark, rows + held_out)
    model = ClassModel.learn(docs_df, F.expr(NEGATIVE_ID), 6, 6, block_bytes=1500)

    tokens = _flatten_tokens(rows)
    counts, (classes, n_steps) = Counter(tokens), _reference_exchange_clustering(
        tokens, 6, 6
    )
    assert n_steps > 2
    assert sorted_rows(model.words()) == sorted(
        (word, counts[word], classes[word]) for word in counts
    )

    class_bigrams = _count_class_bigrams(tokens, classes, 8)
    unknown_class = 7
    oov_bigrams = _count_class_bigrams(
        tokens, {w: classes[w] for w in counts if counts[w] > 1}, 8
    )
    class_bigrams[unknown_class], class_bigrams[:, unknown_class] = (
        oov_bigrams[unknown_class],
        oov_bigrams[:, unknown_class],
    )

    def log_prob(prev_token: str, token: str) -> float:
        prev_class = classes.get(prev_token, unknown_class)
        token_class = classes.get(token, unknown_class)
        class_count = class_bigrams[:, token_class].sum()
        prior = (class_count + 1) / (class_bigrams.sum() + 8)
        transition_prob = (class_bigrams[prev_class, token_class] + 20 * prior) / (
            class_bigrams[prev_class].sum() + 20
        )
        return math.log10(transition_prob * max(counts[token], 1) / class_count)

    tokens_by_doc = {
        doc_id: _flatten_tokens([(doc_id, text)]) for doc_id, text in rows + held_out
    }
    assert index_by_key(model.scores(), "doc_id", "score") == pytest.approx(
        {
            doc_id: sum(map(log_prob, ["", *doc_tokens], doc_tokens))
            for doc_id, doc_tokens in tokens_by_doc.items()
        }
    )


def test_best_classes_breaks_ties_by_lowest_class_id():
    assert word_classes.best_classes(np.ones((1, 10)), np.ones((5, 5))).tolist() == [0]
