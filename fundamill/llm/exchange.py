"""Exchange clustering of words (Kneser and Ney, 1993; Martin, Liermann and Ney, 1998)."""

import numpy as np


def _entropy_term(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    membership = np.eye(n_classes)[classes]
    return membership.T @ bigrams @ membership


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the class-dependent part of a class bigram model's log likelihood."""
    marginal_terms = (
        _entropy_term(class_bigrams.sum(axis=0)).sum()
        + _entropy_term(class_bigrams.sum(axis=1)).sum()
    )
    return _entropy_term(class_bigrams).sum() - marginal_terms


def _log_likelihood_gains(
    class_bigrams: np.ndarray,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return the gain in `log_likelihood` from adding an unassigned word to each class.

    `left_counts` and `right_counts` count the preceding and following words by class.
    `self_count` is the number of times the word follows itself.
    """

    def entropy_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
        return _entropy_term(counts + increment) - _entropy_term(counts)

    cell_deltas = entropy_delta(class_bigrams, right_counts) + entropy_delta(
        class_bigrams.T, left_counts
    )
    np.fill_diagonal(
        cell_deltas,
        entropy_delta(
            class_bigrams.diagonal(), left_counts + right_counts + self_count
        ),
    )
    row_deltas = entropy_delta(
        class_bigrams.sum(axis=1) + left_counts, right_counts.sum() + self_count
    )
    column_deltas = entropy_delta(
        class_bigrams.sum(axis=0) + right_counts, left_counts.sum() + self_count
    )
    return cell_deltas.sum(axis=1) - row_deltas - column_deltas


def run_exchange_clustering(
    bigrams: np.ndarray, classes: np.ndarray, n_open: int
) -> np.ndarray:
    """Reassign each word to the class that maximizes the likelihood, repeating until convergence.

    `bigrams[v, w]` counts how often word w follows word v, and `classes` is the initial assignment.
    Classes numbered `n_open` and above are fixed: no word is moved into or out of them.
    """
    classes, n_classes = classes.copy(), max(n_open, classes.max() + 1)
    class_bigrams = count_class_bigrams(bigrams, classes, n_classes)
    self_counts = bigrams.diagonal()
    off_diagonal = bigrams - np.diag(self_counts)
    while True:
        previous_classes = classes.copy()
        for word in np.flatnonzero(classes < n_open):
            left_counts = np.bincount(classes, off_diagonal[:, word], n_classes)
            right_counts = np.bincount(classes, off_diagonal[word], n_classes)
            _update_class_counts(
                class_bigrams,
                classes[word],
                -left_counts,
                -right_counts,
                -self_counts[word],
            )
            gains = _log_likelihood_gains(
                class_bigrams, left_counts, right_counts, self_counts[word]
            )[:n_open]
            if gains.max() > gains[classes[word]] + 1e-9 * (1 + abs(gains.max())):
                classes[word] = gains.argmax()
            _update_class_counts(
                class_bigrams,
                classes[word],
                left_counts,
                right_counts,
                self_counts[word],
            )
        if (classes == previous_classes).all():
            return classes


def _update_class_counts(
    class_bigrams: np.ndarray,
    class_id: int,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_count: float,
) -> None:
    class_bigrams[:, class_id] += left_counts
    class_bigrams[class_id] += right_counts
    class_bigrams[class_id, class_id] += self_count
