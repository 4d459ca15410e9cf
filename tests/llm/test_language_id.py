from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fundamill.llm import language_id
from tests.helpers import index_by_key, sorted_rows
from tests.llm.corpus import documents, generate_text

SYLLABLES = {"aa": "ka to mi ra su", "bb": "ber ung sch ein ö", "cc": "ра бо ты ни е"}


def generate_language_text(language: str, n_words: int, seed: int = 0) -> str:
    return generate_text(seed, n_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, generate_language_text(lang, 200, 100 + n), lang)
        for lang in SYLLABLES
        for n in range(4)
    ]
    rows += [
        (20, None, "aa"),
        (21, generate_language_text("aa", 5000), None),
        (None, "", "bb"),
        rows[0],
    ]
    return language_id.learn_languages(documents(spark, rows))


def labels(spark, identifier, texts, **options) -> list:
    docs_df = documents(spark, list(enumerate(texts)))
    labeled_df = docs_df.withColumn(
        "label", language_id.identify_language(identifier, **options)
    )
    return [
        label
        for _, label in sorted(index_by_key(labeled_df, "doc_id", "label").items())
    ]


@given(st.lists(st.lists(st.integers(0, 7), max_size=6), max_size=4), st.integers(0, 6))
def test_viterbi_finds_optimal_path(sequences, penalty):
    scores = -np.random.default_rng(1).integers(0, 6, (8, 3)).astype(np.float32)
    lengths = np.array(list(map(len, sequences)), int)
    states = language_id.viterbi_decode(
        scores, np.array(sum(sequences, []), int), lengths, penalty
    )
    for codes, decoded_path in zip(sequences, np.split(states, np.cumsum(lengths))):

        def score_path(path) -> float:
            switches = sum(prev != curr for prev, curr in pairwise(path))
            return sum(scores[step] for step in zip(codes, path)) - penalty * switches

        assert score_path(decoded_path) == max(
            map(score_path, product(range(3), repeat=len(codes)))
        )


def reference_viterbi(emissions: np.ndarray, penalty: float) -> list[int]:
    totals, paths = np.zeros(emissions.shape[1]), [[] for _ in emissions.T]
    for emission in emissions:
        best_state, switch_score = totals.argmax(), totals.max() - penalty
        paths = [
            paths[best_state if total < switch_score else state] + [state]
            for state, total in enumerate(totals)
        ]
        totals = np.maximum(totals, switch_score) + emission
    return paths[totals.argmax()]


@pytest.mark.parametrize("stretch", [1, 5, 16, 256])
@pytest.mark.parametrize("penalty", [0, 3, 15, 1000])
def test_chunked_decoding_preserves_paths_and_tie_breaking(stretch, penalty):
    rng = np.random.default_rng(penalty)
    scores = -rng.integers(0, 4, (20, 3)).astype(np.float32)
    lengths = np.array([0, 1, 700, 16, 0, 257, 33, 0])
    codes = rng.integers(0, len(scores), lengths.sum())
    states = language_id.viterbi_decode(scores, codes, lengths, penalty, stretch)
    sequences = np.split(scores[codes], np.cumsum(lengths))
    assert states.tolist() == sum(
        (reference_viterbi(emissions, penalty) for emissions in sequences), []
    )


def test_splits_mixed_language_text_into_spans(spark, identifier):
    parts = [
        ("aa", generate_language_text("aa", 10)),
        ("bb", generate_language_text("bb", 40).upper()),
        ("cc", generate_language_text("cc", 1)),
    ]
    text = "🙂 12 " + "!\n«".join(part for _, part in parts) + "»"
    [label] = labels(spark, identifier, [text])
    assert [(span.lang, text[span.start : span.end]) for span in label.spans] == parts
    assert label.lang == "bb"
    letter_counts = [len(part.replace(" ", "")) for _, part in parts]
    assert label.score == pytest.approx(letter_counts[1] / sum(letter_counts))


def test_switch_penalty_suppresses_loanword_span(spark, identifier):
    text = f"{generate_language_text('aa', 10)} berungsch {generate_language_text('aa', 10)}"
    assert len(labels(spark, identifier, [text])[0].spans) == 1
    assert len(labels(spark, identifier, [text], switch_penalty=1.0)[0].spans) == 3


def test_handles_edge_case_texts(spark, identifier):
    texts = [
        None,
        "",
        "12 + 3 ☺\ufe0f",
        "αβγ δε",
        "щ",
        f"{generate_language_text('aa', 99)} {generate_language_text('bb', 30_000)}",
    ]
    actual = labels(spark, identifier, texts)
    assert [tuple(label) for label in actual[:3]] == [("und", 0, [])] * 3
    assert [(label.lang, round(label.score, 1)) for label in actual[3:]] == [
        ("aa", 0),
        ("cc", 1),
        ("bb", 1),
    ]


def test_filter_keeps_requested_languages_and_preserves_schema(spark, identifier):
    rows = [
        (1, generate_language_text("aa", 9)),
        (1, generate_language_text("aa", 9)),
        (2, generate_language_text("bb", 9)),
        (3, None),
        (4, "αβγ"),
    ]
    docs_df = documents(spark, rows)
    filtered_df = language_id.filter_by_language(docs_df, identifier)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted_rows(filtered_df, "doc_id") == [(1,), (1,), (2,)]
    assert sorted_rows(
        language_id.filter_by_language(docs_df, identifier, ["bb"]), "doc_id"
    ) == [(2,)]


def test_untrained_model_drops_only_texts_without_letters(spark):
    docs_df = documents(spark, [(1, "some words"), (2, "42")])
    untrained_model = language_id.learn_languages(docs_df)
    assert labels(spark, untrained_model, ["some words"])[0].lang == "und"
    assert sorted_rows(
        language_id.filter_by_language(docs_df, untrained_model), "doc_id"
    ) == [(1,)]
    assert (
        language_id.filter_by_language(documents(spark, []), untrained_model).collect()
        == []
    )


def test_labels_and_scores_match_brute_force(spark):
    def hash_ngrams(word: str) -> list[int]:
        data = f" {word} ".encode()
        ngrams = (
            data[i : i + size]
            for size in range(1, 5)
            for i in range(len(data) - size + 1)
        )
        return [(int.from_bytes(ngram) * 0x9E3779B1 % 2**32) >> 15 for ngram in ngrams]

    # "bb" and "twin" have identical training text, so every tie must resolve to the first, "bb".
    training_texts = {
        "aa": generate_language_text("aa", 300),
        "bb": generate_language_text("bb", 300),
        "twin": generate_language_text("bb", 300),
    }
    counts = [
        Counter(sum(map(hash_ngrams, text.split()), []))
        for text in training_texts.values()
    ]

    def score_word(word: str) -> np.ndarray:
        freqs = np.array(
            [
                [counter[bucket] / counter.total() for bucket in hash_ngrams(word)]
                for counter in counts
            ]
        )
        log_probs = np.log(0.99 * freqs + 0.01 / 2**17).sum(axis=1)
        return np.maximum(
            (log_probs - log_probs.max()) / 4, -language_id._MAX_WORD_EVIDENCE
        )

    def predict_label(words: list[str]) -> tuple:
        scores = np.array(list(map(score_word, words)))
        positions = np.arange(len(words))
        paths = map(np.array, product(range(3), repeat=len(words)))
        best_path = max(
            paths,
            key=lambda path: scores[positions, path].sum()
            - 3 * (np.diff(path) != 0).sum(),
        )
        letter_counts = np.bincount(best_path, list(map(len, words)))
        likelihoods = np.exp(scores[best_path == letter_counts.argmax()].sum(axis=0))
        score = (
            letter_counts.max()
            / letter_counts.sum()
            * likelihoods.max()
            / likelihoods.sum()
        )
        return list(training_texts)[letter_counts.argmax()], pytest.approx(
            score, rel=1e-4
        )

    texts = [
        "kato mira",
        "berung",
        "kato schein öber",
        "sumi ein raka toto",
        "xyz kato",
    ]
    rows = [(1, text, language) for language, text in training_texts.items()]
    model = language_id.learn_languages(documents(spark, rows))
    actual = [row[:2] for row in labels(spark, model, texts, switch_penalty=3)]
    assert actual == [predict_label(text.split()) for text in texts]
    assert actual[1] == ("bb", pytest.approx(0.5, abs=0.01))
