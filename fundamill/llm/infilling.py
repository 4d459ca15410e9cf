"""The fill-in-the-middle transformation (Bavarian et al., 2022), implemented with piece tables.

Each text is split at two random token boundaries, and the middle is moved to the end so that a
model learns to generate it from the prefix and suffix:

    psm    <P>prefix<S>suffix<M>middle
    spm    <S>suffix<P>prefix<M>middle

A token is a word with its leading ASCII whitespace, or a text's trailing whitespace. Random values
are derived from a hash of the seed and `doc_id`, so task retries produce the same output. No
shuffle is required.

Null texts and null ids are treated as empty strings. Empty texts and texts that contain a sentinel
stay `plain`. Texts are never truncated, and equal split points yield an empty middle. Duplicate
rows get the same output, and empty input yields an empty result.
"""

from dataclasses import dataclass
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundamill.errors import UsageError
from fundamill.functions.columns import bind, evaluate_once
from fundamill.llm import piece_table
from fundamill.llm.arrays import string_bytes
from fundamill.llm.frames import doc_id, limit_arrow_batches, valid_utf8_text
from fundamill.llm.piece_table import SENTINELS, TEXT, make_piece

PLAIN = "plain"

# Indices of a split text's six piece descriptors. Each format is a permutation of them.
_PREFIX, _MIDDLE, _SUFFIX, _PREFIX_MARK, _MIDDLE_MARK, _SUFFIX_MARK = range(6)
ARRANGEMENTS = {
    "psm": [_PREFIX_MARK, _PREFIX, _SUFFIX_MARK, _SUFFIX, _MIDDLE_MARK, _MIDDLE],
    "spm": [_SUFFIX_MARK, _SUFFIX, _PREFIX_MARK, _PREFIX, _MIDDLE_MARK, _MIDDLE],
}

_SPLITS_SCHEMA = "struct<n_tokens: long, prefix_bytes: long, middle_bytes: long>"


@dataclass(frozen=True)
class InfillingConfig:
    """Sampling rates, seed and sentinels for the fill-in-the-middle transformation."""

    percent: int = 50
    """Percentage of documents to transform."""
    spm_percent: int = 80
    """Percentage of transformed documents that use the suffix-first `spm` format."""
    seed: int = 42
    marks: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    """Sentinels that precede the prefix, middle and suffix."""

    def __post_init__(self):
        # Reject overlaps, or a sentinel and adjacent text could be parsed as another sentinel.
        for sentinel, other in product(self.marks, repeat=2):
            overlaps = any(
                other.startswith(sentinel[start:]) for start in range(1, len(sentinel))
            )
            if overlaps or sum(sentinel in candidate for candidate in self.marks) > 1:
                raise UsageError(
                    f"The sentinel {sentinel!r} overlaps itself or another one."
                )

    @property
    def sentinels(self) -> bytes:
        """The buffer of concatenated sentinels shared by all documents."""
        return "".join(self.marks).encode()


def _compute_splits(
    texts: pa.Array, one_draw: pa.Array, other_draw: pa.Array
) -> pa.Array:
    """Return each text's token count and prefix and middle byte lengths, given two random draws."""
    data, offsets = string_bytes(texts)
    is_space = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~is_space[:-1] & is_space[1:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_offsets = np.searchsorted(boundaries, offsets)
    n_tokens = np.diff(token_offsets)
    split_indices = np.stack([one_draw.to_numpy(), other_draw.to_numpy()]) % (
        n_tokens + 1
    )
    middle_start, middle_end = boundaries[
        token_offsets[:-1] + np.sort(split_indices, axis=0)
    ]
    field_names = ["n_tokens", "prefix_bytes", "middle_bytes"]
    return pa.StructArray.from_arrays(
        [n_tokens, middle_start - offsets[:-1], middle_end - middle_start], field_names
    )


def _seeded_random_ints(seed: int) -> list[Column]:
    """Return four unsigned 32-bit integers that depend only on the seed and `doc_id`."""
    key = F.concat(
        F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    )
    hex_chunks = (F.substring(F.sha2(key, 256), 1 + 8 * i, 8) for i in range(4))
    return [F.conv(chunk, 16, 10).cast("long") for chunk in hex_chunks]


def _select_by_form(
    form: Column, choices: dict[str, Column], default: Column
) -> Column:
    return F.coalesce(
        *(F.when(form == name, choice) for name, choice in choices.items()), default
    )


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Return the training text `output` and split metadata for each row of `docs(doc_id, text)`.

    The other columns are `doc_id`, `text`, `n_tokens`, `form`, `prefix_chars` and `middle_chars`
    (null if plain), and `pieces`: the output as a piece table over `text`. The `output` column is
    only computed if it is selected.
    """
    limit_arrow_batches(docs.sparkSession)
    text = F.col("text")
    form = F.col("form")
    parts = F.col("parts")
    *split_draws, sample_draw, form_draw = _seeded_random_ints(config.seed)
    has_sentinel = F.exists(
        F.lit(list(config.marks)), lambda sentinel: text.contains(sentinel)
    )
    selected_form = (
        F.when(
            (text == "") | (sample_draw % 100 >= config.percent) | has_sentinel, PLAIN
        )
        .when(form_draw % 100 < config.spm_percent, "spm")
        .otherwise("psm")
    )

    prefix_and_rest = piece_table.cut(
        piece_table.whole(text), _PREFIX, F.col("cuts.prefix_bytes")
    )
    text_pieces = piece_table.cut(prefix_and_rest, _MIDDLE, F.col("cuts.middle_bytes"))
    sizes = [len(sentinel.encode()) for sentinel in config.marks]
    sentinel_pieces = [
        make_piece(SENTINELS, *span)
        for span in zip(accumulate(sizes, initial=0), sizes)
    ]
    pieces_by_form = {
        name: piece_table.permute(parts, order) for name, order in ARRANGEMENTS.items()
    }

    def count_chars(part_index: int) -> Column:
        part_text = piece_table.content(parts[part_index], text, config.sentinels)
        return F.when(form != PLAIN, F.length(part_text)).cast("long")

    return (
        docs.select(doc_id(), valid_utf8_text())
        .withColumns(
            {
                "form": selected_form,
                "cuts": F.arrow_udf(_compute_splits, _SPLITS_SCHEMA)(
                    text, *split_draws
                ),
            }
        )
        .withColumn(
            "parts", evaluate_once(F.concat(text_pieces, F.array(*sentinel_pieces)))
        )
        .withColumn(
            "pieces", _select_by_form(form, pieces_by_form, piece_table.whole(text))
        )
        .select(
            "doc_id",
            "text",
            "cuts.n_tokens",
            "form",
            count_chars(_PREFIX).alias("prefix_chars"),
            count_chars(_MIDDLE).alias("middle_chars"),
            "pieces",
            piece_table.render(F.col("pieces"), text, config.sentinels).alias("output"),
        )
    )


def original_pieces(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Return the original text as a piece table over `output`.

    Locates the sentinels to build the six piece descriptors, then applies the inverse of the
    format's permutation to restore their original order.
    """

    def restore_pieces(order: list[int]) -> Column:
        sentinels = [config.marks[index - _PREFIX_MARK] for index in order[::2]]
        starts = [
            F.octet_length(F.substring_index(output, sentinel, 1))
            for sentinel in sentinels
        ]

        def build_pieces(boundaries: Column) -> Column:
            pieces = []
            for i, size in enumerate(len(sentinel.encode()) for sentinel in sentinels):
                content_start = boundaries[i] + size
                pieces += [make_piece(TEXT, boundaries[i], size)]
                pieces += [
                    make_piece(TEXT, content_start, boundaries[i + 1] - content_start)
                ]
            return piece_table.permute(
                F.array(*pieces), piece_table.invert_permutation(order)
            )

        return F.slice(
            bind(F.array(*starts, F.octet_length(output)), build_pieces),
            1,
            _PREFIX_MARK,
        )

    pieces_by_form = {
        name: restore_pieces(order) for name, order in ARRANGEMENTS.items()
    }
    return _select_by_form(form, pieces_by_form, piece_table.whole(output))


def restore_original_text(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Invert `fill_in_middle`, recovering the exact original text from `output` and `form`."""
    pieces = original_pieces(output, form, config)
    return piece_table.render(pieces, output, config.sentinels)
