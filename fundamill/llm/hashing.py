"""Batched 64-bit hashing of words and word n-grams."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from fundamill.llm.arrays import list_lengths, lengths_to_offsets

# Same seed as Spark's `xxhash64`, so word hashes match between Python and Spark.
_SEED = 42
# The two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text word counts."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    word_counts = np.diff(
        lengths_to_offsets(is_word)[lengths_to_offsets(list_lengths(tokens))]
    )
    return tokens.flatten().filter(is_word), word_counts


def hash_each(words: pa.StringArray) -> np.ndarray:
    """Return the XXH64 hash of each word."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh64_intdigest, word_bytes, repeat(_SEED)), np.uint64, len(words)
    )


def hash_words(words: pa.StringArray) -> np.ndarray:
    """Return the same hashes as `hash_each`, hashing each distinct word only once."""
    encoded = words.dictionary_encode()
    return hash_each(encoded.dictionary)[encoded.indices.to_numpy()]


def extend(runs: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Update each sequence hash in `runs` with its next value. An empty sequence hashes to zero."""
    mixed = runs * _MULTIPLIERS[0] + following
    for multiplier in _MULTIPLIERS:
        mixed ^= mixed >> 31
        mixed *= multiplier
    return mixed ^ mixed >> 31
