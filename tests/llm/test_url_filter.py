import math
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundamill.llm.queries import URL_RULES
from fundamill.llm.url_filter import Rule, Segmenter, judge_urls, fit_segmenter
from tests.helpers import index_by_key, create_dataframe, sorted_rows
from tests.llm.corpus import with_conflicting_columns

SEGMENTER = Segmenter(
    dict.fromkeys("best casino bonus daily news garden city test".split(), 5.0)
)


def pages(spark, urls):
    return with_conflicting_columns(
        create_dataframe(spark, list(enumerate(urls)), "page_id INT, url STRING")
    )


@given(st.text("ab", min_size=1, max_size=9))
def test_viterbi_finds_minimum_cost_segmentation(text):
    costs = {"a": 2.0, "b": 2.2, "ab": 3.1, "ba": 4.5, "aba": 3.7, "bb": 1.9}

    def min_cost(suffix: str) -> float:
        prefixes = [word for word in costs if suffix.startswith(word)]
        return min(
            (costs[word] + min_cost(suffix[len(word) :]) for word in prefixes),
            default=0,
        )

    words = Segmenter(costs).split(text)
    assert "".join(words) == text
    assert sum(map(costs.get, words)) == pytest.approx(min_cost(text))


def test_segmenter_learns_vocabulary_and_keeps_unknown_substrings_intact(spark):
    titles_df = create_dataframe(
        spark, [("Best garden tips",), ("/garden-news",), (None,)], "title STRING"
    )
    segmenter = fit_segmenter(titles_df)
    assert segmenter.split("bestgardennews") == ["best", "garden", "news"]
    assert segmenter.split("zorkycasino") == ["zorky", "casino"]
    assert segmenter.split("downloads") == ["downloads"]
    assert segmenter.split("freeporn") == ["free", "porn"]


def test_vocabulary_includes_words_of_any_length(spark):
    long_word = "donaudampfschifffahrtsgesellschaft"
    segmenter = fit_segmenter(
        create_dataframe(spark, [(f"My TV, a {long_word}",)], "title STRING")
    )
    assert segmenter.split(f"mytva{long_word}") == ["my", "tv", "a", long_word]


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [Rule("block", "test", "/x/"), Rule("allow", "a.test")]
    rules += [Rule("allow", "b.example"), Rule("block", "b.example")]
    result_df = judge_urls(
        pages(spark, ["http://a.test/x/", "http://b.example/"]), SEGMENTER, rules
    )
    assert sorted_rows(result_df, "rule", "verdict") == [
        ("a.test/", "allow"),
        ("b.example/", "block"),
    ]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.com/x?y#z": ("a.com", "/x", "com/", "allow"),
        "https://m.example.com/en/1": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "x://WWW.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://net/es/?to=http://b.com/": ("net", "/es/", "net/es/", "block"),
        "http://a.com?/x": ("a.com", "", None, "allow"),
        "http://É.net:80/fr/\n": ("É.net:80", "/fr/\n", None, "allow"),
        "a.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"http://{'q' * 20_000}.net/fr/": (
            f"{'q' * 20_000}.net",
            "/fr/",
            "net/fr/",
            "block",
        ),
    }
    result_df = judge_urls(pages(spark, cases), SEGMENTER, URL_RULES)
    assert index_by_key(
        result_df, "page_id", "host", "path", "rule", "verdict"
    ) == dict(enumerate(cases.values()))


def test_probabilities_match_multinomial_naive_bayes(spark):
    tokens = {
        "http://bestcasino.test/win/win": "best casino test /win /win",
        "http://casinobonus.test/": "casino bonus test",
        "http://citynews.test/casino": "city news test /casino",
        "http://dailynews.test/": "daily news test",
        "http://garden.test/news": "garden test /news",
        "http://bestbonus.other/win": "best bonus other /win",
        "http://citygarden.test/": "city garden test",
    }
    rows = [words.split() for words in tokens.values()]
    blocked = Counter(sum(rows[:2], []))
    allowed = Counter(sum(rows[2:5], []))

    def score_class(counts: Counter, n_rows: int, words: list[str]) -> float:
        total = counts.total() + 0.1 * len(blocked | allowed)
        known_words = [word for word in words if word in blocked | allowed]
        return (n_rows + 1) * math.prod(
            (counts[word] + 0.1) / total for word in known_words
        )

    label = F.when(F.col("page_id") < 5, F.col("page_id") < 2)
    result_df = judge_urls(pages(spark, tokens), SEGMENTER, label=label)
    _, verdicts, probabilities = zip(
        *sorted_rows(result_df, "page_id", "verdict", "block_probability")
    )
    assert probabilities == pytest.approx(
        [
            1 / (1 + score_class(allowed, 3, words) / score_class(blocked, 2, words))
            for words in rows
        ]
    )
    assert verdicts[5:] == ("block", "allow")


def test_classifier_bootstraps_from_seed_words_without_labels(spark):
    urls = ["http://casinobonus.test/win"] * 20 + ["http://dailynews.test/city"] * 60
    result_df = judge_urls(pages(spark, [*urls, "http://bonus.test/win"]), SEGMENTER)
    verdicts = index_by_key(result_df, "page_id", "verdict")
    assert [verdicts[n] for n in range(81)] == ["block"] * 20 + ["allow"] * 60 + [
        "block"
    ]


def test_handles_empty_input_duplicate_rows_and_null_ids(spark):
    empty_df = pages(spark, [])
    assert (
        judge_urls(empty_df, fit_segmenter(empty_df.select("url")), URL_RULES).collect()
        == []
    )
    duplicates_df = pages(spark, ["http://a.net/es/"] * 2).withColumn(
        "page_id", F.lit(None).cast("int")
    )
    result_df = judge_urls(duplicates_df, SEGMENTER, URL_RULES)
    assert sorted_rows(result_df, "page_id", "verdict") == [(None, "block")] * 2


def test_host_segmentation_uses_word_seen_once_in_large_corpus(spark):
    titles = [("garden news " * 1000,)] * 300 + [("Zorblat",)]
    segmenter = fit_segmenter(create_dataframe(spark, titles, "title STRING"))
    # The hostnames are synthetic test data.
    urls = [
        "http://zorblatpoker.test/",
        "http://gardennews.test/",
        "http://qq.7/",
        None,
    ]
    result_df = judge_urls(pages(spark, urls), segmenter)
    assert sorted_rows(result_df, "page_id", "host_words", "verdict") == [
        (0, ["zorblat", "poker", "test"], "block"),
        (1, ["garden", "news", "test"], "allow"),
        (2, ["qq"], "allow"),
        (3, [], "allow"),
    ]


def _reference_self_training(hosts: dict[str, Counter], seed_word: str) -> set[str]:
    """Return the hosts flagged by self-training, given each host's mean token counts per URL."""
    flagged = {host for host in hosts if seed_word in hosts[host]}
    vocabulary = sum(hosts.values(), Counter())
    while True:
        positive_counts = sum((hosts[host] for host in flagged), Counter())
        negative_counts = sum(
            (hosts[host] for host in hosts.keys() - flagged), Counter()
        )
        scale = (negative_counts.total() + len(vocabulary)) / (
            positive_counts.total() + len(vocabulary)
        )

        def likelihood_ratio(token_counts: Counter) -> float:
            return math.prod(
                (
                    scale
                    * (positive_counts[token] + 1)
                    / (negative_counts[token] - count + 1)
                )
                ** count
                for token, count in token_counts.items()
                if vocabulary[token] > count
            )

        if not (
            newly_flagged := {
                host
                for host in hosts.keys() - flagged
                if likelihood_ratio(hosts[host]) > 10
            }
        ):
            return flagged
        flagged |= newly_flagged


def test_self_training_matches_reference_and_flags_hosts_without_seed_words(spark):
    # The hostnames and their words are synthetic test data.
    gambling_words = "wager lucky spin bonus cash dice chips prize".split()
    benign_words = (
        "garden news city daily books music travel school river bread".split()
    )
    rng, tokens, labels = random.Random(6), {}, {}
    for i in range(240):
        words = gambling_words if i % 4 == 0 else benign_words
        host_words = [*rng.sample(words, 2), rng.choice(["best", "world", "online"])]
        labels[host := "".join(host_words) + ".test"] = words is gambling_words
        for path in rng.sample([*words, "about", "home"], rng.choice([1, 2, 4])):
            tokens[host, path] = [*host_words, "test", f"/{path}"]
    pages_df = pages(spark, [f"http://{host}/{path}" for host, path in tokens])
    titles_df = create_dataframe(
        spark, [(" ".join(words),) for words in tokens.values()], "title STRING"
    )
    result_df = judge_urls(pages_df, fit_segmenter(titles_df), seeds=["wager"])
    columns = "page_id", "host", "verdict", "block_probability"
    _, hosts, verdicts, probabilities = zip(*sorted_rows(result_df, *columns))

    n_urls = Counter(hosts)
    mean_token_counts = {host: Counter() for host in labels}
    for (host, _), words in tokens.items():
        mean_token_counts[host].update({word: 1 / n_urls[host] for word in words})
    flagged = _reference_self_training(mean_token_counts, "wager")

    def score_class(is_flagged: bool, words: list[str]) -> float:
        rows = [
            url_tokens
            for (host, _), url_tokens in tokens.items()
            if (host in flagged) == is_flagged
        ]
        counts = Counter(token for url_tokens in rows for token in url_tokens)
        total = counts.total() + 0.1 * len(set().union(*tokens.values()))
        return (len(rows) + 1) * math.prod(
            (counts[word] + 0.1) / total for word in words
        )

    expected = [
        1 / (1 + score_class(False, words) / score_class(True, words))
        for words in tokens.values()
    ]
    assert probabilities == pytest.approx(expected)
    unseeded = [
        (host, verdict) for host, verdict in zip(hosts, verdicts) if "wager" not in host
    ]
    assert sum(labels[host] for host, _ in unseeded) > 0.1 * len(unseeded)
    assert sum(labels[host] != (verdict == "block") for host, verdict in unseeded) == 0
