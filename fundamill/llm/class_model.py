"""Score documents with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(its class | previous word's class) * P(word | its class)

Classes come from exchange clustering of all words; see `word_classes`. Counts cover all training
documents, and the vocabulary size is unbounded because it is never collected or broadcast.

Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. A null or empty
text has only the end token, and texts are never truncated. Rows with a null `held_out` are used for
training. Duplicate rows are each counted, and ids may be null. Ties in word frequency or class score
are broken in favour of the lower value. Without training data every word is unknown, and empty
input produces an empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundamill.llm.arrays import to_list_array, lengths_to_parent_indices
from fundamill.llm.frames import doc_id, aggregate_arrays, valid_utf8_text
from fundamill.llm.word_blocks import BLOCK_BYTES, Block, WordBlocks, iter_blocks
from fundamill.llm.word_classes import (
    Clustering,
    cluster,
    count_bigrams,
    smoothed_transition_probs,
    training_codes,
    with_classes,
)
from fundamill.sources.folders import materialize

N_CLASSES = 32
N_COMMON_WORDS = 1024
MIN_GAIN = 0.01

_SCORES_SCHEMA = "doc_id LONG, held_out BOOLEAN, n_tokens LONG, n_known LONG, base_score DOUBLE, score DOUBLE"


def _tokenize(texts: pa.StringArray) -> pa.ListArray:
    """Split texts into ASCII-lowercased words. An appended space produces the empty end token."""
    padded = pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def _local_word_counts(block: Block) -> np.ndarray:
    return np.bincount(training_codes(block), minlength=len(block.words))


def _to_singleton_lists(values: np.ndarray) -> pa.ListArray:
    return to_list_array(values, np.ones(len(values), int))


def _global_word_counts(block: Block) -> np.ndarray:
    """Return the corpus-wide training count of each word in a block joined to `_VocabularyShard`."""
    return block.answers.flatten().to_numpy().astype(np.int64)


class _VocabularyShard:
    """Accumulates word counts for one shard of the vocabulary."""

    def __init__(self):
        self.counts: dict[bytes, int] = {}

    def learn(self, words: list[bytes], partial_counts: pa.ListArray) -> None:
        current_counts = np.fromiter(
            map(self.counts.get, words, repeat(0)), np.int64, len(words)
        )
        self.counts.update(
            zip(words, (current_counts + partial_counts.flatten().to_numpy()).tolist())
        )

    def answer(self, words: list[bytes]) -> pa.ListArray:
        return _to_singleton_lists(
            np.fromiter(map(self.counts.get, words), np.int64, len(words))
        )


def _compute_vocabulary_stats(
    counted_blocks: WordBlocks, n_common_words: int
) -> tuple[int, int, list[bytes]]:
    """Return the total and distinct training token counts, and the most frequent words."""

    def summarise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            counts = _global_word_counts(block)
            frequencies, frequency_indices = np.unique(counts, return_inverse=True)
            n_tokens = np.bincount(frequency_indices, _local_word_counts(block)).astype(
                np.int64
            )
            top_codes = 1 + np.argsort(-counts[1:], kind="stable")[:n_common_words]
            words = [None] * len(frequencies) + [
                block.words[code] for code in top_codes
            ]
            yield pa.record_batch(
                {
                    "word": pa.array(words, pa.binary()),
                    "count": np.append(frequencies, counts[top_codes]),
                    "n_tokens": np.append(n_tokens, np.zeros_like(top_codes)),
                }
            )

    schema = "word BINARY, count LONG, n_tokens LONG"
    summaries = materialize(
        counted_blocks.table.mapInArrow(summarise_blocks, schema).filter("count > 0")
    )
    # A word with frequency c contributes c tokens, so dividing by c gives the distinct word count.
    by_count = summaries.groupBy("count").agg(F.sum("n_tokens").alias("n_tokens"))
    n_tokens, n_distinct = by_count.selectExpr(
        "sum(n_tokens)", "sum(n_tokens div count)"
    ).first()
    ranked = summaries.dropna().distinct().orderBy(F.desc("count"), "word")
    return (
        n_tokens or 0,
        n_distinct or 0,
        [bytes(row.word) for row in ranked.take(n_common_words)],
    )


@dataclass(frozen=True)
class ClassModel:
    """A class-based bigram model, stored as corpus blocks with each word's count and class."""

    blocks: DataFrame
    clustering: Clustering
    n_tokens: int
    n_distinct: int

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        held_out: Column,
        n_classes: int = N_CLASSES,
        n_common_words: int = N_COMMON_WORDS,
        block_bytes: int = BLOCK_BYTES,
        min_gain: float = MIN_GAIN,
    ) -> "ClassModel":
        """Train on the rows of `docs(doc_id, text)` that are not `held_out`.

        Classes are initialised from the `n_common_words` most frequent words. Exchange clustering then
        runs on all words until a step's relative drop in training perplexity is at most `min_gain`.
        """
        is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
        blocks = WordBlocks.of(
            docs.select(doc_id(), is_held_out, valid_utf8_text()),
            _tokenize,
            block_bytes,
        )
        counted_blocks = blocks.join(
            _VocabularyShard,
            lambda block: _to_singleton_lists(_local_word_counts(block)),
            reused=True,
        )
        n_tokens, n_distinct, top_words = _compute_vocabulary_stats(
            counted_blocks, n_common_words
        )
        clustering, classes = cluster(
            blocks.table, n_distinct, top_words, n_classes, min_gain
        )
        return cls(
            with_classes(counted_blocks.table, classes),
            clustering,
            n_tokens,
            n_distinct,
        )

    def words(self) -> DataFrame:
        """Return each training `word` with its `count` and `word_class`. The end token is empty."""
        clustering = self.clustering

        def extract_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, classes in clustering.in_blocks(batches):
                columns = [
                    pa.array(block.words, pa.string()),
                    _global_word_counts(block),
                    classes,
                ]
                yield pa.record_batch(columns, ["word", "count", "word_class"])

        block_words = self.blocks.mapInArrow(
            extract_words, "word STRING, count LONG, word_class INT"
        )
        return block_words.filter("count > 0").distinct()

    def _class_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the class transition probabilities and the token count of each class.

        Out-of-vocabulary words form the last class. As in Good-Turing estimation, its statistics are
        estimated from the words seen exactly once.
        """
        clustering = self.clustering
        oov_class = self.clustering.n_classes + 1

        def count_transitions(
            counts: np.ndarray, batches: Iterator[pa.RecordBatch]
        ) -> None:
            bigram_counts, oov_counts = np.split(counts, 2)
            for block, classes in clustering.in_blocks(batches):
                codes = training_codes(block)
                count_bigrams(bigram_counts, classes[codes])
                count_bigrams(
                    oov_counts,
                    np.where(_global_word_counts(block) == 1, oov_class, classes)[
                        codes
                    ],
                )

        counts = aggregate_arrays(
            self.blocks, (2 * (oov_class + 1), oov_class + 1), count_transitions
        )
        bigram_counts, oov_counts = np.split(counts, 2)
        bigram_counts[oov_class], bigram_counts[:, oov_class] = (
            oov_counts[oov_class],
            oov_counts[:, oov_class],
        )
        return smoothed_transition_probs(bigram_counts), np.maximum(
            bigram_counts.sum(axis=0), 1
        )

    def scores(self) -> DataFrame:
        """Return the log10 probability of every document, held out or not, under two models.

        The output columns are `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
        `train_tokens`, `base_score` from an add-one unigram baseline, and `score` and `perplexity`
        from the class model. An unknown word is as likely as a word seen once, so gibberish is not
        rewarded.
        """
        clustering = self.clustering
        baseline_total = self.n_tokens + self.n_distinct + 1
        transition_probs, class_sizes = self._class_statistics()

        def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, classes in clustering.in_blocks(batches):
                counts = _global_word_counts(block)
                classes = np.where(counts > 0, classes, clustering.n_classes + 1)
                token_classes = classes[block.codes]
                doc_indices = lengths_to_parent_indices(block.lengths)
                baseline_logp = np.log10((counts + 1) / baseline_total)
                emission_logp = np.log10(np.maximum(counts, 1) / class_sizes[classes])
                token_logp = (
                    np.log10(transition_probs)[np.roll(token_classes, 1), token_classes]
                    + emission_logp[block.codes]
                )
                yield pa.record_batch(
                    {
                        "doc_id": block.rows["doc_id"],
                        "held_out": block.rows["held_out"],
                        "n_tokens": block.lengths.astype(np.int64),
                        "n_known": np.bincount(
                            doc_indices, (counts > 0)[block.codes]
                        ).astype(np.int64),
                        "base_score": np.bincount(
                            doc_indices, baseline_logp[block.codes]
                        ),
                        "score": np.bincount(doc_indices, token_logp),
                    }
                )

        return self.blocks.mapInArrow(score_blocks, _SCORES_SCHEMA).select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            F.lit(self.n_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
            F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
        )


def score_documents(docs: DataFrame, held_out: Column, *args, **kwargs) -> DataFrame:
    """Train a model and return its document scores. Arguments are passed to `ClassModel.learn`."""
    return ClassModel.learn(docs, held_out, *args, **kwargs).scores()
