"""Language identification with support for mixed-language texts.

A word's script narrows the candidates to the languages written in that script. Naive Bayes over the
word's byte n-grams scores the candidates, and Viterbi decoding finds the best language sequence for
the whole text, with a penalty for each switch. A word is a run of letters and combining marks.

Rows are labelled independently, so duplicate rows get the same label and an empty input produces an
empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundamill.errors import UsageError
from fundamill.llm.arrays import (
    BATCH_BYTES,
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    lengths_to_parent_indices,
    rebatch,
    string_bytes,
)
from fundamill.llm.frames import aggregate_arrays, valid_utf8_text
from fundamill.llm.words import replace_separators

UNDETERMINED = "und"
SWITCH_PENALTY = 15.0
MIN_SCORE = 0.4
MAX_LANGUAGES = 256

# The main Unicode blocks of each script, as inclusive code point ranges. All other letters fall
# into one extra catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}

_N_SCRIPTS = len(SCRIPT_RANGES) + 1
# A language is a candidate for a script if at least this fraction of its training words use it.
_MIN_SCRIPT_SHARE = 0.02
_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_N_BUCKETS = 1 << _BUCKET_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)
# Fraction of each language's n-gram probability mass that is spread uniformly over all buckets.
_SMOOTHING = 0.01
# Cap on one word's evidence against a language, so a single name or code can't force a switch.
_MAX_WORD_EVIDENCE = 10.0
_EXCLUDED_SCORE = -1e4
_CHUNK_WORDS = 256
_WARMUP_DIVISOR = 8
_LABEL_SCHEMA = "lang STRING, score DOUBLE, spans ARRAY<STRUCT<start: LONG, end: LONG, lang: STRING>>"


@dataclass(frozen=True)
class _Words:
    """Lowercased words for a batch of texts, flattened and dictionary-encoded."""

    distinct: pa.StringArray
    codes: np.ndarray
    starts: np.ndarray
    """Start offset of each word within its text, in code points."""
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "_Words":
        token_lists = pc.split_pattern(
            replace_separators(texts, keep_digits=False), " "
        )
        tokens = token_lists.flatten()
        text_offsets = token_lists.offsets.to_numpy()
        token_lengths = pc.utf8_length(tokens).to_numpy()
        starts = lengths_to_offsets(token_lengths + 1)
        starts = starts[:-1] - np.repeat(
            starts[text_offsets[:-1]], list_lengths(token_lists)
        )
        is_word = token_lengths > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        words_per_text = np.diff(lengths_to_offsets(is_word)[text_offsets])
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            starts[is_word],
            words_per_text,
        )


def _detect_scripts(words: pa.StringArray) -> np.ndarray:
    """Return the script index of each word, based on its first letter."""
    initials = pc.utf8_slice_codeunits(words, 0, 1).dictionary_encode()
    code_points = np.array([ord(letter) for letter in initials.dictionary.to_pylist()])
    scripts = np.full(len(code_points), _N_SCRIPTS - 1)
    for script_idx, ranges in enumerate(SCRIPT_RANGES.values()):
        for first, last in ranges:
            scripts[(first <= code_points) & (code_points <= last)] = script_idx
    return scripts[initials.indices.to_numpy()]


def _hash_ngrams(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash buckets, one row per n-gram length, and each word's offset in a row.

    Words are padded with a space on both sides. N-grams that would extend past the padding go to
    the sentinel bucket `_N_BUCKETS`.
    """
    data, offsets = string_bytes(pc.binary_join_element_wise(" ", words, " ", ""))
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(data), dtype=np.int32
    )
    packed = np.zeros(len(data), np.uint32)
    buckets = np.empty((_MAX_NGRAM_LENGTH, len(data)), np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        packed = packed << 8 | np.roll(data, -shift)
        hashed = (packed * _HASH_FACTOR) >> (32 - _BUCKET_BITS)
        buckets[shift] = np.where(shift < remaining_bytes, hashed, _N_BUCKETS)
    return buckets, offsets


class _Trellis:
    """Viterbi trellis: each position's best state and those trailing it by more than `penalty`."""

    def __init__(self, scores: np.ndarray, codes: np.ndarray, penalty: float):
        self.scores = np.ascontiguousarray(scores.T)
        self.codes = codes
        self.penalty = penalty
        self.leaders = np.zeros(len(codes), np.uint8)
        self.outrun = np.zeros((len(self.scores), len(codes)), bool)

    def advance(
        self, starts: np.ndarray, lengths: np.ndarray, path_scores: np.ndarray
    ) -> np.ndarray:
        """Run the forward pass, vectorized over chunks, and return their final path scores.

        `path_scores` holds each chunk's initial score per state, relative to the best state.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = starts[order]
        path_scores = path_scores.take(order, axis=1)
        active_counts = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        for step, n_active in enumerate(active_counts):
            positions = starts[:n_active] + step
            active_scores = path_scores[:, :n_active]
            active_scores += self.scores.take(self.codes[positions], axis=1)
            self.leaders[positions] = active_scores.argmax(axis=0)
            active_scores -= active_scores.max(axis=0)
            self.outrun[:, positions] = active_scores < -self.penalty
            np.maximum(active_scores, -self.penalty, out=active_scores)
        return path_scores[:, np.argsort(order)]

    def trace_back(self, offsets: np.ndarray) -> np.ndarray:
        """Backtrack the best paths one span at a time.

        A span starts after the last position where its state trailed by more than the penalty.
        """
        positions = np.arange(len(self.codes), dtype=np.int32)
        backpointers = np.empty_like(positions)
        for state, is_switch in enumerate(self.outrun):
            last_switch = np.maximum.accumulate(np.where(is_switch, positions, -1))
            np.copyto(backpointers, last_switch, where=self.leaders == state)
        is_span_end = np.zeros(len(positions), bool)
        starts, cursors = offsets[:-1], offsets[1:] - 1
        while (is_active := cursors >= starts).any():
            is_span_end[cursors[is_active]] = True
            starts = starts[is_active]
            cursors = backpointers[cursors[is_active]]
        return np.repeat(
            self.leaders[is_span_end], np.diff(positions[is_span_end], prepend=-1)
        )


def viterbi_decode(
    scores: np.ndarray,
    codes: np.ndarray,
    lengths: np.ndarray,
    penalty: float,
    chunk_size: int = _CHUNK_WORDS,
) -> np.ndarray:
    """Viterbi-decode a batch of sequences and return the best-path state at each position.

    `codes` holds the concatenated sequences and `lengths` their lengths. The emission score is
    `scores[code, state]` and each state change costs `penalty`. Ties are broken by staying in the
    current state, then by the lowest state index.

    Long sequences are split into chunks that are decoded together. Each chunk's initial scores are
    estimated from a short warm-up, and the chunk is recomputed if they differ from the previous
    chunk's final scores. `chunk_size` therefore affects run time but never the result.
    """
    trellis = _Trellis(scores, codes, penalty)
    offsets = lengths_to_offsets(lengths)
    n_chunks = -(-lengths // chunk_size)
    seq_indices = lengths_to_parent_indices(n_chunks)
    chunk_offsets = chunk_size * (
        np.arange(len(seq_indices)) - lengths_to_offsets(n_chunks)[seq_indices]
    )
    starts = offsets[seq_indices] + chunk_offsets
    sizes = np.minimum(lengths[seq_indices] - chunk_offsets, chunk_size)

    initial_scores = np.zeros((scores.shape[1], len(seq_indices)), scores.dtype)
    warmup_lengths = np.minimum(chunk_offsets, chunk_size // _WARMUP_DIVISOR)
    initial_scores = trellis.advance(
        starts - warmup_lengths, warmup_lengths, initial_scores
    )
    final_scores = trellis.advance(starts, sizes, initial_scores)
    while (
        is_stale := (chunk_offsets > 0)
        & (initial_scores != np.roll(final_scores, 1, axis=1)).any(axis=0)
    ).any():
        to_rerun = np.flatnonzero(is_stale & ~np.roll(is_stale, 1))
        initial_scores[:, to_rerun] = final_scores[:, to_rerun - 1]
        final_scores[:, to_rerun] = trellis.advance(
            starts[to_rerun], sizes[to_rerun], initial_scores[:, to_rerun]
        )
    return trellis.trace_back(offsets)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Trained language ID model. Its size depends only on the number of languages: 0.5 MB each."""

    languages: list[str]
    weights: np.ndarray
    """Log probabilities, indexed by language and n-gram bucket."""
    uses_script: np.ndarray
    """Mask of candidate languages, indexed by script and language."""

    def word_scores(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's log odds against its best language, and whether it has a candidate."""
        buckets, offsets = _hash_ngrams(words)
        scores = np.empty((len(words), len(self.languages)), np.float32)
        for language_idx, weights in enumerate(self.weights):
            position_scores = sum(weights.take(row) for row in buckets)
            scores[:, language_idx] = np.add.reduceat(position_scores, offsets[:-1])
        is_candidate = self.uses_script[_detect_scripts(words)]
        has_candidate = is_candidate.any(axis=1)
        scores -= scores.max(axis=1, keepdims=True, where=is_candidate, initial=-np.inf)
        scores = np.maximum(scores / _MAX_NGRAM_LENGTH, -_MAX_WORD_EVIDENCE)
        scores[~is_candidate] = _EXCLUDED_SCORE
        scores[~has_candidate] = 0
        return scores, has_candidate

    def label(
        self, texts: pa.StringArray, penalty: float = SWITCH_PENALTY
    ) -> pa.StructArray:
        """Predict `lang`, `score` and `spans` for each text. See `identify_language`."""
        words = _Words.of(texts)
        scores, has_candidate = self.word_scores(words.distinct)
        states = viterbi_decode(scores, words.codes, words.per_text, penalty)
        text_indices = lengths_to_parent_indices(words.per_text)
        n_texts = len(texts)
        n_languages = len(self.languages)
        word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]

        letter_counts = np.bincount(
            text_indices * n_languages + states,
            word_lengths * has_candidate[words.codes],
            n_texts * n_languages,
        ).reshape(n_texts, n_languages)
        dominant_languages = letter_counts.argmax(axis=1)
        letter_fractions = letter_counts.max(axis=1) / np.maximum(
            np.bincount(text_indices, word_lengths, n_texts), 1
        )
        is_dominant = states == dominant_languages[text_indices]
        dominant_text_indices = text_indices[is_dominant]
        dominant_codes = words.codes[is_dominant]
        log_odds = np.stack(
            [
                np.bincount(dominant_text_indices, lang_scores[dominant_codes], n_texts)
                for lang_scores in scores.T
            ]
        )
        confidence = 1 / np.exp(log_odds - log_odds.max(axis=0)).sum(axis=0)

        labels = pa.array([*self.languages, UNDETERMINED])
        first_word_indices = np.flatnonzero(
            np.diff(text_indices * n_languages + states, prepend=-1)
        )
        last_word_indices = np.flatnonzero(
            np.diff(text_indices * n_languages + states, append=-1)
        )
        starts = words.starts[first_word_indices]
        ends = words.starts[last_word_indices] + word_lengths[last_word_indices]
        spans = pa.StructArray.from_arrays(
            [starts, ends, labels.take(states[first_word_indices])],
            ["start", "end", "lang"],
        )
        return pa.StructArray.from_arrays(
            [
                labels.take(
                    np.where(words.per_text > 0, dominant_languages, n_languages)
                ),
                letter_fractions * confidence,
                to_list_array(
                    spans,
                    np.bincount(text_indices[first_word_indices], minlength=n_texts),
                ),
            ],
            ["lang", "score", "spans"],
        )


def learn_languages(labelled_docs: DataFrame) -> LanguageIdentifier:
    """Train a model from the n-gram and script counts of `labelled_docs(text, lang)`.

    Rows with a null `lang` are ignored, and duplicate rows are counted every time. If no labelled
    rows remain, the only language is `und`.
    """
    labelled_docs = labelled_docs.select(
        valid_utf8_text(), F.col("lang").cast("string")
    ).dropna(subset="lang")
    language_rows = labelled_docs.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(language_rows) > MAX_LANGUAGES:
        raise UsageError(
            f"The column lang has more than {MAX_LANGUAGES} different values."
        )
    languages = sorted(row.lang for row in language_rows) or [UNDETERMINED]

    def accumulate_counts(
        totals: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        for batch in rebatch(batches):
            for language in batch["lang"].unique().to_pylist():
                words = _Words.of(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                word_counts = np.bincount(words.codes).astype(float)
                buckets, offsets = _hash_ngrams(words.distinct)
                weights = np.repeat(word_counts, np.diff(offsets))
                ngram_counts = sum(
                    np.bincount(row, weights, _N_BUCKETS + 1) for row in buckets
                )
                script_counts = np.bincount(
                    _detect_scripts(words.distinct), word_counts, _N_SCRIPTS
                )
                counts = np.concatenate([ngram_counts[:_N_BUCKETS], script_counts])
                totals[:, languages.index(language)] += counts.astype(np.int64)

    totals = aggregate_arrays(
        labelled_docs, (_N_BUCKETS + _N_SCRIPTS, len(languages)), accumulate_counts
    )
    ngram_probs, script_shares = (
        part / part.sum(axis=0).clip(min=1) for part in np.split(totals, [_N_BUCKETS])
    )
    weights = np.zeros((len(languages), _N_BUCKETS + 1), np.float32)
    weights[:, :_N_BUCKETS] = np.log(
        (1 - _SMOOTHING) * ngram_probs.T + _SMOOTHING / _N_BUCKETS
    )
    # If the training data has no words at all, every language is a candidate for every script.
    return LanguageIdentifier(
        languages, weights, (script_shares >= _MIN_SCRIPT_SHARE) | ~script_shares.any()
    )


def identify_language(
    identifier: LanguageIdentifier, switch_penalty: float = SWITCH_PENALTY
) -> Column:
    """Return a struct column with the language prediction, based only on the `text` column.

    `spans` lists the single-language segments, with `start` and `end` as zero-based code point
    offsets. `lang` is the language with the most letters, with ties broken alphabetically. `score`,
    from 0 to 1, is that language's fraction of the letters times its probability on its own spans.

    Null texts and texts without letters get `und`, score 0 and no spans. Words in a script that no
    language uses are merged into the surrounding span but lower the score; a text with only such
    words gets the first language and score 0. Texts are never truncated.
    """

    @F.arrow_udf(f"STRUCT<{_LABEL_SCHEMA}>")
    def label(texts: pa.Array) -> pa.Array:
        batches = rebatch([pa.record_batch({"text": texts})], 2 * BATCH_BYTES)
        return pa.concat_arrays(
            [identifier.label(batch["text"], switch_penalty) for batch in batches]
        )

    return label(valid_utf8_text())


def filter_by_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    languages: list[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Filter `docs(text, ...)` to rows in `languages` (default: any) scoring at least `min_score`.

    Texts without letters are always dropped. A model trained on no data keeps all other texts.
    """
    prediction = identify_language(identifier)
    is_confident = (prediction["score"] > 0) & (prediction["score"] >= min_score)
    return docs.filter(
        is_confident & prediction["lang"].isin(languages or identifier.languages)
    )
