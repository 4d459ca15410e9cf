"""A BM25 inverted index that is searched with block-max WAND (Ding and Suel, 2011).

Search is vectorised across queries: their cursors are stored in flat arrays, and each iteration
advances every active query to its next pivot.
"""

from dataclasses import dataclass

import numpy as np

from fundamill.llm.arrays import lengths_to_offsets, lengths_to_parent_indices

K1 = 1.2
B = 0.75
BLOCK_POSTINGS = 16

# Weights are stored as fixed-point integers so that their sums compare exactly.
_FIXED_POINT_SCALE = 2**30
_ENTRY_BITS = 32
_NO_ENTRY = 2**_ENTRY_BITS - 1


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal non-negative values."""
    return np.flatnonzero(np.diff(values, prepend=-1))


@dataclass(frozen=True)
class Collection:
    """Collection-wide BM25 statistics. A single index may cover only a subset of the entries."""

    n_entries: int
    n_occurrences: int
    spread: np.ndarray
    """The document frequency of each indexed term across the whole collection."""

    @classmethod
    def of(cls, entries: np.ndarray, terms: np.ndarray) -> "Collection":
        """Compute collection statistics from the occurrences of `terms` in `entries`."""
        doc_freqs = np.bincount(
            np.unique(terms << _ENTRY_BITS | entries) >> _ENTRY_BITS
        )
        return cls(len(np.unique(entries)), len(entries), doc_freqs)


@dataclass(frozen=True)
class Bm25Index:
    """Concatenated posting lists. Postings are encoded as `term << 32 | entry` and globally sorted.

    Each entry's weights are normalised to sum to 1, so a score is the fraction of the entry's BM25
    self-score that a query achieves. Each list ends with a `_NO_ENTRY` sentinel posting, where
    exhausted cursors stop.
    """

    postings: np.ndarray
    weights: np.ndarray
    list_starts: np.ndarray
    list_maxima: np.ndarray
    block_ends: np.ndarray
    """The last posting of each block."""
    block_maxima: np.ndarray

    @classmethod
    def build(
        cls,
        entries: np.ndarray,
        terms: np.ndarray,
        block_size: int = BLOCK_POSTINGS,
        collection: Collection | None = None,
    ) -> "Bm25Index":
        """Index the occurrences of `terms` in `entries`. Term ids must be contiguous."""
        postings, term_freqs = np.unique(
            terms << _ENTRY_BITS | entries, return_counts=True
        )
        term_ids = postings >> _ENTRY_BITS
        entry_ids = postings & _NO_ENTRY
        entry_lengths = np.bincount(entries)
        doc_freqs = np.bincount(term_ids)
        stats = collection or Collection.of(entries, terms)
        idf = np.log1p((stats.n_entries - stats.spread + 0.5) / (stats.spread + 0.5))
        length_norms = K1 * (
            1 - B + B * entry_lengths * stats.n_entries / max(stats.n_occurrences, 1)
        )
        weights = (
            idf[term_ids]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norms[entry_ids])
        )
        weights = np.ceil(
            _FIXED_POINT_SCALE * weights / np.bincount(entry_ids, weights)[entry_ids]
        ).astype(np.int64)

        list_ends = np.cumsum(doc_freqs)
        postings = np.insert(
            postings, list_ends, np.arange(len(doc_freqs)) << _ENTRY_BITS | _NO_ENTRY
        )
        weights = np.insert(weights, list_ends, 0)
        list_starts = lengths_to_offsets(doc_freqs + 1)[:-1]
        list_positions = np.arange(len(postings)) - np.repeat(
            list_starts, doc_freqs + 1
        )
        block_starts = np.flatnonzero(list_positions % block_size == 0)
        return cls(
            postings,
            weights,
            list_starts,
            np.maximum.reduceat(weights, list_starts),
            np.maximum.reduceat(postings, block_starts),
            np.maximum.reduceat(weights, block_starts),
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every (query, entry, score) that scores at least `threshold`, which must be positive.

        `queries` and `terms` are parallel arrays of query and term ids. Duplicate pairs count once.
        """
        min_score = int(threshold * _FIXED_POINT_SCALE)
        pairs = np.sort(queries.astype(np.int64) << _ENTRY_BITS | terms)
        pairs = pairs[_run_starts(pairs)]
        queries = pairs >> _ENTRY_BITS
        cursors = self.postings[self.list_starts[pairs & _NO_ENTRY]]
        hits = []
        while len(queries):
            order = np.argsort(
                queries << _ENTRY_BITS | cursors & _NO_ENTRY, kind="stable"
            )
            queries, cursors, pivots = self._pivots(
                queries[order], cursors[order], min_score
            )
            cursors, scores = self._visit(queries, cursors, pivots, min_score)
            hit_indices = _run_starts(queries)[scores >= min_score]
            hit_scores = np.minimum(scores[scores >= min_score] / _FIXED_POINT_SCALE, 1)
            hits += zip(
                queries[hit_indices].tolist(),
                pivots[hit_indices].tolist(),
                hit_scores.tolist(),
            )
            is_active = cursors & _NO_ENTRY != _NO_ENTRY
            queries = queries[is_active]
            cursors = cursors[is_active]
        return hits

    def _pivots(
        self, queries: np.ndarray, cursors: np.ndarray, min_score: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the pivot for each cursor's query, dropping queries that have none.

        The pivot is the first entry at which the cumulative list maxima reach `min_score`.
        """
        starts = _run_starts(queries)
        ends = np.append(starts[1:], len(queries))
        upper_bounds = lengths_to_offsets(self.list_maxima[cursors >> _ENTRY_BITS])
        pivot_indices = (
            np.searchsorted(upper_bounds, upper_bounds[starts] + min_score) - 1
        )
        has_pivot = np.repeat(pivot_indices < ends, ends - starts)
        pivots = cursors[np.repeat(pivot_indices, ends - starts)[has_pivot]] & _NO_ENTRY
        return queries[has_pivot], cursors[has_pivot], pivots

    def _visit(
        self,
        queries: np.ndarray,
        cursors: np.ndarray,
        pivots: np.ndarray,
        min_score: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cursors advanced past their pivots, and each query's pivot score (0 if skipped).

        A pivot is scored only if the maxima of the blocks covering it sum to at least `min_score`.
        Otherwise, no entry can qualify until one of those blocks ends or another list begins.
        """
        starts = _run_starts(queries)
        query_indices = lengths_to_parent_indices(np.diff(starts, append=len(queries)))
        entries = cursors & _NO_ENTRY
        to_advance = np.flatnonzero(entries <= pivots)
        term_prefixes = (cursors - entries)[to_advance]
        cursor_queries = query_indices[to_advance]
        pivot_postings = term_prefixes | pivots[to_advance]

        blocks = np.searchsorted(self.block_ends, pivot_postings)
        is_candidate = (
            np.bincount(cursor_queries, self.block_maxima[blocks], len(starts))
            >= min_score
        )
        should_score = is_candidate[cursor_queries]
        positions = np.searchsorted(self.postings, pivot_postings[should_score])
        term_scores = self.weights[positions] * (
            self.postings[positions] == pivot_postings[should_score]
        )
        scores = np.bincount(cursor_queries[should_score], term_scores, len(starts))

        entries[to_advance] = np.minimum(
            (self.block_ends[blocks] & _NO_ENTRY) + 1, _NO_ENTRY
        )
        targets = np.where(
            is_candidate, pivots[starts] + 1, np.minimum.reduceat(entries, starts)
        )
        advanced = cursors.copy()
        advanced[to_advance] = self.postings[
            np.searchsorted(self.postings, term_prefixes | targets[cursor_queries])
        ]
        return advanced, scores
