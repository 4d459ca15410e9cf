"""Exact similarity self-join for texts within edit distance 2, without comparing all pairs.

Signatures act as blocking keys: only texts that share one are compared. There are two kinds, and
either alone would find every pair.

Segment signatures are few, regardless of text length. Split the shorter text of a pair into
`_NUM_SEGMENTS` segments. Two edits affect at most two segments, and the substrings before, between
and after them also occur in the longer text: as its prefix, shifted by at most one position, and as
its suffix. However, many texts can differ in only two segments, such as a fund's numbered series.

Texts that share such a hot segment signature are matched by deletion signatures instead: the
variants produced by deleting up to two characters. These are numerous, but only near-duplicates
share one. Deletions skip the prefix and suffix common to all texts with the hot signature, since no
edit is needed there.
"""

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundamill.operators.skew import repartition_by_keys
from fundamill.sources.folders import materialize

MAX_EDITS = 2
_NUM_SEGMENTS = 6

# Possible length changes of the first and second edited segments in the longer text.
_LENGTH_DELTAS = [(0, 0), (0, 1), (1, 0), (1, 1), (1, -1), (-1, 1)]


def _explode_pairs(
    rows: DataFrame, pairs: Iterable[tuple[int, int]], aliases: str
) -> DataFrame:
    return rows.selectExpr(
        "*", f"inline(array({', '.join(map(str, pairs))})) AS ({aliases})"
    )


def _segment_signatures(texts: DataFrame) -> DataFrame:
    """Generate each text's own signatures and those of the texts it could be an edit of."""
    text = F.col("text")
    first = F.col("first")
    second = F.col("second")
    first_delta = F.col("first_growth")
    second_delta = F.col("second_growth")
    base_length = F.col("length") - first_delta - second_delta

    def get_offset(segment: Column) -> Column:
        return (segment * base_length / _NUM_SEGMENTS).cast("int")

    signature = F.xxhash64(
        base_length,
        first,
        second,
        F.left(text, get_offset(first)),
        F.substr(
            text,
            get_offset(first + 1) + first_delta + 1,
            get_offset(second) - get_offset(first + 1),
        ),
        F.right(text, base_length - get_offset(second + 1)),
    )
    with_length = texts.withColumn("length", F.length(text))
    variants = _explode_pairs(
        with_length, _LENGTH_DELTAS, "first_growth, second_growth"
    )
    is_own = (first_delta == 0) & (second_delta == 0)
    return _explode_pairs(
        variants, combinations(range(_NUM_SEGMENTS), 2), "first, second"
    ).select(signature.alias("signature"), text, is_own.alias("is_own"))


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two texts."""
    matches = F.zip_with(
        F.split(left, ""), F.split(right, ""), lambda a, b: a.eqNullSafe(b)
    )
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _find_hot_signatures(signatures: DataFrame, hot_threshold: int) -> DataFrame:
    """Return each hot `signature` with its common prefix (`head`) and suffix (`tail`) lengths."""
    text = F.col("text")
    reversed_text = F.reverse("text")
    # The common prefix of the lexicographic min and max is shared by every text between them.
    aggs = {
        "first": F.min(text),
        "last": F.max(text),
        "shortest": F.min(F.length(text)),
    }
    aggs |= {"first_back": F.min(reversed_text), "last_back": F.max(reversed_text)}
    hot_signatures = (
        signatures.groupBy("signature").count().filter(F.col("count") > hot_threshold)
    )
    hot_groups = signatures.join(hot_signatures, "signature", "left_semi").groupBy(
        "signature"
    )
    prefix_len = F.least(
        _common_prefix_length(F.col("first"), F.col("last")), "shortest"
    )
    suffix_len = _common_prefix_length(F.col("first_back"), F.col("last_back"))
    return hot_groups.agg(*[agg.alias(name) for name, agg in aggs.items()]).select(
        "signature",
        prefix_len.alias("head"),
        F.least(suffix_len, F.col("shortest") - prefix_len).alias("tail"),
    )


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Hash each variant of a text with up to two characters deleted between `head` and `tail`."""

    def delete_char(text: Column, position: Column) -> Column:
        return F.concat(F.left(text, position - 1), F.substr(text, position + 1))

    # Position 0 means no deletion.
    text = F.col("text")
    second_pos = F.col("later")
    first_pos = F.col("earlier")

    def explode_positions(max_pos: Column) -> Column:
        positions = F.when(
            max_pos > F.col("head"), F.sequence(F.col("head") + 1, max_pos)
        )
        return F.explode(F.array_append(F.coalesce(positions, F.array()), 0))

    return (
        texts.withColumn("later", explode_positions(F.length(text) - F.col("tail")))
        .withColumn("earlier", explode_positions(second_pos - 1))
        .select(
            F.xxhash64(delete_char(delete_char(text, second_pos), first_pos)).alias(
                "signature"
            ),
            text,
        )
        .distinct()
    )


def _verified_pairs(shorter: DataFrame, longer: DataFrame) -> DataFrame:
    text_a, text_b = F.col("text_a"), F.col("text_b")
    length_delta = F.length(text_b) - F.length(text_a)
    return (
        shorter.select("signature", F.col("text").alias("text_a"))
        .hint("merge")
        .join(longer.select("signature", F.col("text").alias("text_b")), "signature")
        .filter((length_delta > 0) | ((length_delta == 0) & (text_a < text_b)))
        .select(
            text_a, text_b, F.levenshtein(text_a, text_b, MAX_EDITS).alias("distance")
        )
        .filter(F.col("distance") > 0)
    )


def find_similar_pairs(texts: DataFrame, hot_threshold: int = 32) -> DataFrame:
    """Find all pairs (text_a, text_b, distance) within `MAX_EDITS` in a column of distinct texts.

    Each pair of different texts appears once, with its Levenshtein distance in code points.
    `hot_threshold` only controls which kind of signature finds a pair; it never changes the result.
    """
    signatures = _segment_signatures(repartition_by_keys(texts.toDF("text")))
    hot_signatures = materialize(_find_hot_signatures(signatures, hot_threshold))
    cold_signatures = signatures.join(hot_signatures, "signature", "left_anti")
    affix_lengths = [F.min(affix).alias(affix) for affix in ("head", "tail")]
    hot_texts = (
        signatures.join(hot_signatures, "signature").groupBy("text").agg(*affix_lengths)
    )
    deletions = _deletion_signatures(repartition_by_keys(hot_texts))
    segment_pairs = _verified_pairs(cold_signatures.filter("is_own"), cold_signatures)
    return segment_pairs.unionByName(_verified_pairs(deletions, deletions)).distinct()
