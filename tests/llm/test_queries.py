"""Test the jobs on the sample tables against SQL or plain Python reference implementations."""

import html
import re
import runpy
import struct
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from fundamill.llm import queries
from fundamill.llm.tokenization import PieceModel
from tests.helpers import assert_matches_sql, index_by_key


@pytest.fixture(scope="module")
def data_dir(samples) -> str:
    return str(samples / "sf0.01")


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


@pytest.mark.parametrize(
    "name",
    [
        "exact_copies",
        "boilerplate_lines",
        "minhash_groups",
        "infilling_digests",
        "best_documents",
    ],
)
def test_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(getattr(queries, name)(spark, data_dir), name, data_dir)


def test_main_text_matches_article_content(spark, data_dir):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    assert index_by_key(
        queries.extract_page_texts(spark, data_dir), "page_id", "text"
    ) == {
        page_id: extract_article(page)
        for page_id, page in column(data_dir, "pages", "html").items()
    }


def test_blocks_only_suspicious_hosts_when_no_rule_matches(spark, data_dir):
    unmatched_rows = (
        queries.classify_urls(spark, data_dir).filter("rule IS NULL").collect()
    )
    suspicious_pattern = re.compile("casino|bets|pills|adult|spam|ads")
    assert {
        (row.verdict, bool(suspicious_pattern.search(row.host)))
        for row in unmatched_rows
    } == {
        ("block", True),
        ("allow", False),
    }


def test_flags_exactly_the_documents_containing_benchmark_items(spark, data_dir):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = list(map(normalize, column(data_dir, "benchmark", "text").values()))
    texts = {
        n: normalize(text) for n, text in column(data_dir, "documents", "text").items()
    }
    expected = {n: any(item in text for item in items) for n, text in texts.items()}
    assert any(expected.values())
    assert (
        index_by_key(
            queries.detect_benchmark_leaks(spark, data_dir), "doc_id", "contaminated"
        )
        == expected
    )


def test_token_digests_match_sentencepiece(spark, data_dir):
    tokenizer = PieceModel.load().processor()

    def compute_digests(text: str) -> tuple:
        ids = tokenizer.encode(text, add_bos=True, add_eos=True)
        parts = struct.pack(f"<{len(ids)}I", *ids), tokenizer.decode(ids).encode()
        return len(ids), *(sha256(part).hexdigest() for part in parts)

    result_df = queries.compute_token_digests(spark, data_dir)
    assert index_by_key(result_df, *result_df.columns) == {
        doc_id: compute_digests(text)
        for doc_id, text in column(data_dir, "documents", "text").items()
    }


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_dir
):
    rows = queries.compute_document_perplexities(spark, data_dir).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows)
    held_out = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain > 0.15 * sum(row.n_tokens for row in held_out)


def test_language_detection_accuracy_on_held_out_documents(spark, data_dir):
    languages = column(data_dir, "documents", "lang")
    rows = queries.detect_document_languages(spark, data_dir).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows)
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_job_runs_from_cli(spark, data_dir, tmp_path, monkeypatch):
    options = [
        "--data-dir",
        data_dir,
        "--save",
        str(tmp_path / "copies"),
        "--show",
        "0",
    ]
    monkeypatch.setattr("sys.argv", ["fundamill.llm", "exact_copies", *options])
    monkeypatch.setattr("fundamill.cli.build_session", lambda settings: spark)
    runpy.run_module("fundamill.llm", run_name="__main__")
    assert len(pq.read_table(tmp_path / "copies")) == len(
        column(data_dir, "documents", "text")
    )


def test_conversation_digests_match_unformatted_turns(spark, data_dir):
    path = f"{data_dir}/conversations.parquet"
    conversations = defaultdict(list)
    for row in pq.read_table(path).sort_by("turn").to_pylist():
        conversations[row["conv_id"]].append((row["role"], row["text"]))

    def compute_digests(turns: list) -> tuple:
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        return len(turns), full_digest, len(loss_text), loss_digest

    result_df = queries.compute_conversation_digests(spark.read.parquet(path))
    assert index_by_key(result_df, *result_df.columns[:5]) == {
        key: compute_digests(conversations[key]) for key in conversations
    }


def test_exact_duplicates_match_brute_force(spark, data_dir):
    texts = column(data_dir, "documents", "text")
    normalized = {
        doc_id: re.sub("[ \t-\r]+", " ", text) for doc_id, text in texts.items()
    }
    duplicate_groups = {
        n: [other for other in normalized if normalized[other] == normalized[n]]
        for n in normalized
    }
    assert index_by_key(
        queries.exact_copies(spark, data_dir), "doc_id", "keep_id", "group_size"
    ) == {
        doc_id: (min(group), len(group)) for doc_id, group in duplicate_groups.items()
    }
