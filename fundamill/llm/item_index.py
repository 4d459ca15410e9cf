"""BM25 index over one shard of a benchmark, used to detect leaked benchmark items in texts.

Text is tokenized into lowercase runs of letters and digits, so matching ignores case, punctuation
and line breaks. Words are represented as 64-bit hashes that are consistent across index shards.
"""

import pickle
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundamill.llm.arrays import lengths_to_offsets, lengths_to_parent_indices
from fundamill.llm.bm25 import Bm25Index, Collection
from fundamill.llm.hashing import extend, hash_words, split_words
from fundamill.llm.words import replace_separators

# Items are indexed in pieces. Passages overlap by one piece, so every piece fits in some passage.
_PIECE_WORDS = 16
_PASSAGE_WORDS = 128
_PASSAGE_STRIDE = _PASSAGE_WORDS - _PIECE_WORDS
_NGRAM_WORDS = 4
# Up to this length, the bigram spanning the question/answer boundary could outweigh all others.
_SHORT_ITEM_WORDS = 12
# These scripts have no spaces between words, so each character is treated as a word.
_UNSPACED_SCRIPT_CHAR = r"([\p{Han}\p{Hiragana}\p{Katakana}])"


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for retrieving a candidate item and confirming it as leaked."""

    min_score: float = 0.3
    """Minimum BM25 score of an item piece in a passage, as a fraction of its self-match score."""
    min_overlap: float = 0.5
    """Minimum fraction of the question, the answer or both covered by 4-grams of the text."""
    min_words: int = 10
    """Minimum number of covered words for `min_overlap`. Shorter items must match in full."""
    min_run: int = 13
    """Number of consecutive covered words that counts as a leak regardless of `min_overlap`."""

    def are_met(self, covered: np.ndarray, question_words: int) -> bool:
        """Return whether an item has leaked, given a mask of its words found in the text."""
        parts = (covered[:question_words], covered[question_words:], covered)
        longest_run = (
            np.diff(np.flatnonzero(~covered), prepend=-1, append=len(covered)).max() - 1
        )
        return longest_run >= min(self.min_run, len(covered)) or any(
            part.sum() >= max(self.min_words, self.min_overlap * len(part))
            for part in parts
        )


@dataclass(frozen=True)
class Words:
    """Flattened word hashes for a batch of texts, with the start offset of each text."""

    hashes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Words":
        """Tokenize texts and hash the words."""
        cleaned = replace_separators(texts, keep_digits=True)
        words, lengths = split_words(
            pc.replace_substring_regex(cleaned, _UNSPACED_SCRIPT_CHAR, r" \1 ")
        )
        return cls(hash_words(words), lengths_to_offsets(lengths))

    @cached_property
    def owners(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return lengths_to_parent_indices(np.diff(self.starts))

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Start positions and hashes of the bigrams that do not cross a text boundary."""
        positions = np.flatnonzero(self.owners[:-1] == self.owners[1:])
        return positions, extend(self.hashes[:-1], self.hashes[1:])[positions]


def _ngram_overlap_mask(item: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Return a mask of the item's words covered by an n-gram that also occurs in the text.

    N-grams have `_NGRAM_WORDS` words. A shorter item is treated as a single n-gram.
    """
    ngram_size = min(_NGRAM_WORDS, len(item))

    def iter_ngrams(words: list[int]) -> Iterator[tuple]:
        return zip(*(words[shift:] for shift in range(ngram_size)))

    text_ngrams = set(iter_ngrams(text.tolist()))
    return (
        np.convolve(
            [ngram in text_ngrams for ngram in iter_ngrams(item.tolist())],
            np.ones(ngram_size),
        )
        > 0
    )


def _find_occurrences(phrase: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Return the start position of every exact match of `phrase` in `text`."""
    positions = np.arange(len(text) - len(phrase) + 1)
    for shift, word in enumerate(phrase):
        positions = positions[text[positions + shift] == word]
        if not len(positions):
            break
    return positions


def _contains_question_and_answer(
    question: np.ndarray, answer: np.ndarray, text: np.ndarray
) -> bool:
    """Return whether `text` has non-overlapping exact matches of both parts, in either order."""
    if not len(question_starts := _find_occurrences(question, text)):
        return False
    answer_starts = _find_occurrences(answer, text)
    return (
        (answer_starts >= question_starts[0] + len(question))
        | (answer_starts + len(answer) <= question_starts[-1])
    ).any()


class ItemPieces:
    """Benchmark items split into pieces, with word bigrams as index terms.

    Pieces too short to contain a bigram fall back to unigrams.
    """

    def __init__(self, items: pa.StructArray):
        questions = items.field("question")
        answers = items.field("answer")
        self.item_ids = items.field("item_id").to_pylist()
        self.words = words = Words.of(
            pc.binary_join_element_wise(questions, answers, " ")
        )
        self.question_words = np.diff(Words.of(questions).starts)

        lengths = np.diff(words.starts)
        item_indices = words.owners
        n_pieces = -(-lengths // _PIECE_WORDS)
        positions_in_item = np.arange(len(item_indices)) - words.starts[item_indices]
        piece_ids = (
            lengths_to_offsets(n_pieces)[item_indices]
            + positions_in_item * n_pieces[item_indices] // lengths[item_indices]
        )
        self.items = lengths_to_parent_indices(n_pieces)

        bigram_starts, bigrams = words.pairs
        spans_boundary = (
            positions_in_item[bigram_starts] + 1
            == self.question_words[item_indices[bigram_starts]]
        )
        spans_boundary &= lengths[item_indices[bigram_starts]] <= _SHORT_ITEM_WORDS
        is_indexed = (
            piece_ids[bigram_starts] == piece_ids[bigram_starts + 1]
        ) & ~spans_boundary
        is_unigram = ~np.isin(piece_ids, piece_ids[bigram_starts[is_indexed]])
        self.has_single_words = is_unigram.any()
        self.holders = np.append(
            piece_ids[bigram_starts[is_indexed]], piece_ids[is_unigram]
        )
        term_hashes = np.append(bigrams[is_indexed], words.hashes[is_unigram]).view(
            np.int64
        )
        self.terms, self.term_numbers = np.unique(term_hashes, return_inverse=True)

    def collection(self) -> Collection:
        """Return the BM25 collection statistics for these pieces only."""
        return Collection.of(self.holders, self.term_numbers)

    def index(self, collection: Collection) -> bytes:
        """Build a serialized `ItemIndex`, weighted by the full benchmark's statistics."""
        bm25_arrays = vars(
            Bm25Index.build(self.holders, self.term_numbers, collection=collection)
        )
        item_fields = (
            self.item_ids,
            self.words.hashes,
            self.words.starts,
            self.question_words,
            self.items,
        )
        return pickle.dumps(
            (*item_fields, self.terms, self.has_single_words, bm25_arrays)
        )


@dataclass(frozen=True)
class ItemIndex:
    """Benchmark items and the BM25 index of their pieces, as plain arrays that can be broadcast."""

    item_ids: list[int | None]
    words: np.ndarray
    starts: np.ndarray
    question_words: np.ndarray
    piece_items: np.ndarray
    terms: np.ndarray
    has_single_words: bool
    index: dict[str, np.ndarray]

    def _retrieve(
        self, texts: Words, min_score: float
    ) -> Iterator[tuple[int, int, int, float]]:
        """Query the index with each passage and yield (row, passage start, item index, score)."""
        positions, hashes = texts.pairs
        if self.has_single_words:
            positions = np.append(positions, np.arange(len(texts.hashes)))
            hashes = np.append(hashes, texts.hashes)
        term_ids = (
            pc.index_in(hashes.view(np.int64), pa.array(self.terms))
            .fill_null(-1)
            .to_numpy()
        )
        positions = positions[term_ids >= 0]
        term_ids = term_ids[term_ids >= 0]
        positions_in_text = positions - texts.starts[texts.owners[positions]]
        passage_starts = positions - positions_in_text % _PASSAGE_STRIDE
        in_overlap = (positions_in_text >= _PASSAGE_STRIDE) & (
            positions_in_text % _PASSAGE_STRIDE < _PIECE_WORDS
        )
        query_ids = np.concatenate(
            [passage_starts, passage_starts[in_overlap] - _PASSAGE_STRIDE]
        )
        hits = Bm25Index(**self.index).search(
            query_ids, np.append(term_ids, term_ids[in_overlap]), min_score
        )
        for passage_start, piece_id, score in hits:
            yield texts.owners[passage_start], passage_start, self.piece_items[
                piece_id
            ], score

    def leaks(
        self, texts: Words, criteria: LeakCriteria
    ) -> Iterator[tuple[int, tuple]]:
        """Yield (row, (item id, score, question overlap, answer overlap)) for each leak."""
        hashes = texts.hashes
        text_starts = texts.starts
        matches = defaultdict(list)
        for row, passage_start, item_idx, score in self._retrieve(
            texts, criteria.min_score
        ):
            matches[row, item_idx].append((passage_start, score))
        for (row, item_idx), passages in matches.items():
            item_words = self.words[self.starts[item_idx] : self.starts[item_idx + 1]]
            passage_starts, scores = zip(*passages)
            window_starts = np.maximum(
                np.array(passage_starts) - len(item_words), text_starts[row]
            )
            window_ends = np.minimum(
                np.array(passage_starts) + _PASSAGE_WORDS + len(item_words),
                text_starts[row + 1],
            )
            covered = _ngram_overlap_mask(
                item_words, hashes[window_starts.min() : window_ends.max()]
            )
            question, answer = np.split(item_words, [self.question_words[item_idx]])
            windows = (
                hashes[start:end] for start, end in zip(window_starts, window_ends)
            )
            # 4-grams can't cover a question or answer of under four words that appears on its own.
            if (~covered).sum() < 2 * _NGRAM_WORDS and not covered.all():
                covered |= any(
                    _contains_question_and_answer(question, answer, window)
                    for window in windows
                )
            if criteria.are_met(covered, self.question_words[item_idx]):
                parts = np.split(covered, [self.question_words[item_idx]])
                overlaps = [part.mean() if len(part) else None for part in parts]
                yield row, (self.item_ids[item_idx], max(scores), *overlaps)
