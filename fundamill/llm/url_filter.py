"""Classify URLs as allowed or blocked, using a matching rule or else the words in the URL.

Host names concatenate words, as in `bestcasinobonus.example`. They are segmented with Viterbi under
a unigram model, and multinomial naive Bayes scores the host and path tokens. The classifier is
trained on the supplied labels or, without labels, bootstrapped from seed words by self-training.

The host is the text after the first `://` up to `/`, `?` or `#`, with A-Z lowercased, and the path
runs from there up to `?` or `#`. Both are empty if the URL is null or has no `://`; such a URL has
no tokens and is classified by the prior alone. URLs are never truncated, duplicate rows are all
classified and all used for training, and empty input produces an empty result.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundamill.operators.skew import (
    salted_join,
    repartition_by_keys,
    with_group_aggregates,
)
from fundamill.sources.folders import materialize

# Words that flag a host as gambling, adult, pill-selling, advertising or malicious. Used as the
# default seeds when neither labels nor custom seeds are supplied.
SUSPECT_WORDS = (
    "ads adserver adult bets betting casino escort gambling jackpot malware phishing pills poker "
    "porn roulette slots spam viagra xxx"
).split()
# Likelihood ratio a host's tokens must exceed for self-training to label the host as suspect.
MIN_RATIO = 10.0

# Minimum unigram probability of a word that is explicitly added to the vocabulary.
_ADDED_WORD_SHARE = 1e-4
# Cost of an out-of-vocabulary substring, in nats.
_UNKNOWN_WORD_COST = 8.0
_UNKNOWN_CHAR_COST = 2.5
_SMOOTHING = 0.1
_URL = r"://([^/?#]*)([^?#]*)"
_LETTERS = re.compile(r"[^\W\d_]+")


class Rule(NamedTuple):
    """A rule matching a host and its subdomains, for paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Segmenter:
    """An in-memory unigram segmenter. `costs` maps each word to its negative log probability."""

    costs: dict[str, float]

    @cached_property
    def _lengths(self) -> set[int]:
        return set(map(len, self.costs))

    def split(self, text: str) -> list[str]:
        """Return the most likely segmentation. Out-of-vocabulary substrings are not split."""
        best = [(0.0, 0)]
        unknown = (math.inf, 0)
        for end in range(1, len(text) + 1):
            cost, start = min(unknown, (best[-1][0] + _UNKNOWN_WORD_COST, end - 1))
            unknown = (cost + _UNKNOWN_CHAR_COST, start)
            starts = (end - length for length in self._lengths if length <= end)
            known = (
                (best[start][0] + self.costs.get(text[start:end], math.inf), start)
                for start in starts
            )
            best.append(min([unknown, *known]))
        words, end = [], len(text)
        while end:
            words.append(text[best[end][1] : end])
            end = best[end][1]
        return words[::-1]

    def split_host(self, host: str) -> list[str]:
        """Segment every run of letters in a host into words."""
        return [
            word for letters in _LETTERS.findall(host) for word in self.split(letters)
        ]

    def with_host_words(self, df: DataFrame) -> DataFrame:
        """Add `host_words`, segmenting each distinct `host` once per batch."""

        @F.arrow_udf("array<string>")
        def segment(hosts: pa.Array) -> pa.Array:
            encoded = hosts.dictionary_encode()
            words = [self.split_host(host) for host in encoded.dictionary.to_pylist()]
            return pa.array(words, pa.list_(pa.string())).take(encoded.indices)

        return df.withColumn("host_words", segment("host"))


def _candidate_words(host: str, lengths: Sequence[int]) -> list[str]:
    """Return the distinct alphabetic substrings of `host` whose length is in `lengths`."""
    pairs = product(_LETTERS.findall(host), lengths)
    return sorted(
        {run[i : i + size] for run, size in pairs for i in range(len(run) - size + 1)}
    )


def _segment_hosts(hosts: pa.Array, costs: pa.Array) -> pa.Array:
    words = (
        Segmenter(dict(host_costs.as_py() or ())).split_host(host.as_py())
        for host, host_costs in zip(hosts, costs)
    )
    return pa.array(words, pa.list_(pa.string()))


@dataclass(frozen=True)
class TableSegmenter:
    """A unigram segmenter for any vocabulary size, backed by a (`word`, `cost`) DataFrame."""

    costs: DataFrame
    lengths: Sequence[int]
    """The distinct word lengths in the vocabulary."""

    def split(self, text: str) -> list[str]:
        """Segment like `Segmenter.split`, collecting only the words that occur in `text`."""
        costs_df = self.costs.filter(
            F.col("word").isin(_candidate_words(text, self.lengths))
        )
        return Segmenter(dict(costs_df.collect())).split(text)

    def with_host_words(self, df: DataFrame) -> DataFrame:
        """Add `host_words`, segmenting each distinct `host` using its candidate words' costs."""
        # Use a surrogate key to avoid copying the host string for each candidate word.
        host_id = F.monotonically_increasing_id().alias("number")
        hosts = materialize(df.select("host").distinct().select("host", host_id))
        lengths = self.lengths

        @F.arrow_udf("array<string>")
        def get_candidates(values: pa.Array) -> pa.Array:
            words = (_candidate_words(host, lengths) for host in values.to_pylist())
            return pa.array(words, pa.list_(pa.string()))

        candidates = repartition_by_keys(hosts).select(
            "number", F.explode(get_candidates("host")).alias("word")
        )
        host_costs = (
            salted_join(candidates, self.costs, ["word"], ["number"])
            .groupBy("number")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("word", "cost"))).alias(
                    "costs"
                )
            )
        )
        words = F.arrow_udf(_segment_hosts, "array<string>")("host", "costs").alias(
            "host_words"
        )
        segmented = hosts.join(host_costs, "number", "left").select("host", words)
        return salted_join(df, segmented, ["host"], df.columns, "left")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the `host` and `path` columns from a URL."""
    utf8_url = F.make_valid_utf8(F.coalesce(url.cast("string"), F.lit("")))
    host = F.translate(
        F.regexp_extract(utf8_url, _URL, 1), ascii_uppercase, ascii_lowercase
    )
    return host.alias("host"), F.regexp_extract(utf8_url, _URL, 2).alias("path")


def fit_segmenter(
    texts: DataFrame, extra_words: Iterable[str] = SUSPECT_WORDS
) -> TableSegmenter:
    """Fit a unigram segmenter on a single-column DataFrame of text, such as titles or URL paths.

    The vocabulary includes every word, regardless of length or frequency. It also includes
    `extra_words`, even if they do not occur in `texts`.
    """
    words = texts.select(F.explode(_words(texts[0])).alias("word"))
    counts = materialize(words.groupBy("word").count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    corpus_costs = counts.select("word", F.log(total / F.col("count")).alias("cost"))
    extra_costs = texts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(extra_words)).cast("array<string>")),
        F.lit(-math.log(_ADDED_WORD_SHARE)),
    )
    costs = materialize(
        corpus_costs.union(extra_costs).groupBy("word").agg(F.min("cost").alias("cost"))
    )
    return TableSegmenter(costs, costs.agg(F.collect_set(F.length("word"))).first()[0])


def longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest rule matching `host` and `path` as (`rule`, `verdict`), or null if none.

    Ties are broken by the longer host, then in favour of `block`.
    """
    by_host = defaultdict(list)
    for verdict, host, path in rules:
        fields = {"size": len(host + path), "host_size": len(host), "verdict": verdict}
        fields |= {"rule": host + path, "path": path}
        by_host[host].append(
            F.struct(*(F.lit(fields[name]).alias(name) for name in fields))
        )
    if not by_host:
        return F.lit(None).cast("struct<rule: string, verdict: string>")
    rule_map = F.map_from_arrays(
        F.lit(list(by_host)), F.array(*map(F.array, by_host.values()))
    )
    depths = sorted({host.count(".") + 1 for host in by_host})
    host_matches = F.array(
        *(rule_map[F.substring_index("host", ".", -depth)] for depth in depths)
    )
    candidates = F.flatten(F.array_compact(host_matches))
    return F.array_max(
        F.filter(candidates, lambda rule: F.startswith("path", rule["path"]))
    )


def _log_odds(examples: DataFrame) -> DataFrame:
    """Fit naive Bayes on the `tokens` of rows with a `label`; return every row's log `odds`."""
    classes = {
        "blocked": F.count_if(F.col("label")),
        "allowed": F.count_if(~F.col("label")),
    }
    class_aggs = [count.alias(name) for name, count in classes.items()]
    tokens = examples.select("row", "label", F.explode_outer("tokens").alias("token"))
    counts = materialize(tokens.dropna().groupBy("token").agg(*class_aggs))
    n_rows = examples.agg(*class_aggs).first()
    totals = counts.agg(
        *(F.sum(F.col(name) + _SMOOTHING).alias(name) for name in classes)
    ).first()
    if not (n_rows.blocked and n_rows.allowed):
        counts = counts.filter(F.lit(False))
    p_blocked, p_allowed = (
        (F.col(name) + _SMOOTHING) / F.lit(totals[name]) for name in classes
    )
    weights = counts.select("token", F.log(p_blocked / p_allowed).alias("weight"))
    prior = math.log((n_rows.blocked + 1) / (n_rows.allowed + 1))
    return (
        salted_join(tokens, weights, ["token"], ["row"], "left")
        .groupBy("row")
        .agg(F.round(prior + F.zeroifnull(F.sum("weight")), 9).alias("odds"))
    )


def _find_suspect_hosts(
    df: DataFrame, seeds: Sequence[str], min_ratio: float
) -> DataFrame:
    """Return each `host` that contains a seed word or is confidently flagged by self-training.

    Token counts are averaged over each host's URLs so that large hosts do not dominate. Each
    iteration fits naive Bayes with add-one smoothing on suspect versus other hosts, scores the
    other hosts leave-one-out, and adds the confident predictions, until none are added. No prior is
    used, because the fraction of hosts with a seed word says little about that of similar hosts.
    """
    url_counts = df.groupBy("host").agg(F.count("*").alias("n_rows"))
    freqs = (
        df.select("host", F.explode("tokens").alias("token"))
        .groupBy("host", "token")
        .count()
    )
    freqs = salted_join(freqs, url_counts, ["host"], ["token"])
    freqs = materialize(
        freqs.select("host", "token", F.expr("count / n_rows").alias("share"))
    )
    suspects = materialize(
        freqs.filter(F.col("token").isin(*seeds)).select("host").distinct()
    )
    share = F.col("share")
    is_unlabelled = F.col("is_suspect").isNull()
    classes = {"bad": ~is_unlabelled, "good": is_unlabelled}
    sums = {
        name: F.sum(F.when(cond, share).otherwise(0)) + 1
        for name, cond in classes.items()
    }
    while n_suspects := suspects.count():
        flags = suspects.withColumn("is_suspect", F.lit(True))
        flagged = materialize(salted_join(freqs, flags, ["host"], ["token"], "left"))
        by_token = flagged.groupBy("token").agg(
            *(expr.alias(name) for name, expr in sums.items())
        )
        total_bad, total_good = by_token.agg(*map(F.sum, sums)).first()
        weight = F.log(F.col("bad") / total_bad) - F.log(
            (F.col("good") - share) / total_good
        )
        new_suspects = (
            with_group_aggregates(
                flagged, ["token"], ["host"], n_users=F.count("*"), **sums
            )
            .filter(is_unlabelled & (F.col("n_users") > 1))
            .groupBy("host")
            .agg(F.round(F.sum(share * weight), 9).alias("evidence"))
            .filter(F.col("evidence") > math.log(min_ratio))
        )
        suspects = materialize(suspects.union(new_suspects.select("host")))
        if suspects.count() == n_suspects:
            break
    return suspects


def judge_urls(
    pages: DataFrame,
    segmenter: Segmenter | TableSegmenter,
    rules: Sequence[Rule] = (),
    label: Column | None = None,
    seeds: Sequence[str] = SUSPECT_WORDS,
    min_ratio: float = MIN_RATIO,
) -> DataFrame:
    """Classify each row of `pages(page_id, url)` as `allow` or `block`, with supporting details.

    The classifier is trained on rows where the boolean `label` is not null; true means block.
    Without a `label`, a URL is a positive example if its host contains one of the `seeds`, which
    should be in the segmenter's vocabulary, or resembles such hosts with a likelihood ratio above
    `min_ratio`. The classifier predicts `block` when its probability exceeds 0.5. With examples of
    only one class it always predicts that class, and with no examples it predicts `allow`.

    The output columns are `page_id`, `host`, `path`, `rule` (host plus path, or null), `verdict`,
    `block_probability` and `host_words`.
    """
    label_col = F.lit(None) if label is None else label
    segmented = segmenter.with_host_words(
        pages.select(
            "page_id",
            *host_and_path(F.col("url")),
            label_col.cast("boolean").alias("label"),
        )
    )
    # Prefix path tokens: a word is a weaker signal in a path (e.g. a news story's) than in a host.
    path_words = F.transform(
        _words(F.col("path")), lambda word: F.concat(F.lit("/"), word)
    )
    urls = materialize(segmented.withColumn("row", F.monotonically_increasing_id()))
    examples = urls.withColumn("tokens", F.concat("host_words", path_words))
    if label is None:
        suspects = _find_suspect_hosts(examples, seeds, min_ratio).withColumn(
            "label", F.lit(True)
        )
        labelled = salted_join(
            examples.drop("label"), suspects, ["host"], ["row"], "left"
        )
        examples = materialize(labelled.select("row", "tokens", "label").fillna(False))
    log_odds = _log_odds(examples)
    predicted_verdict = F.when(F.col("odds") > 0, "block").otherwise("allow")
    return (
        urls.join(log_odds, "row")
        .withColumn("fitting", longest_matching_rule(rules))
        .select(
            "page_id",
            "host",
            "path",
            "fitting.rule",
            F.coalesce("fitting.verdict", predicted_verdict).alias("verdict"),
            (1 / (1 + F.exp(-F.col("odds")))).alias("block_probability"),
            "host_words",
        )
    )
