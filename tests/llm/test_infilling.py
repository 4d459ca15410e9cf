import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fundamill.errors import UsageError
from fundamill.llm import piece_table
from fundamill.llm.infilling import (
    InfillingConfig,
    fill_in_middle,
    restore_original_text,
)
from tests.helpers import sorted_rows
from tests.llm.corpus import documents, sort_rows, generate_text

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
COLUMNS = "doc_id", "n_tokens", "form", "prefix_chars", "middle_chars", "output"


def reference_infill(
    doc_id: int | None, text: str | None, config: InfillingConfig
) -> tuple:
    text, key = text or "", f"{config.seed}:{'' if doc_id is None else doc_id}"
    tokens = TOKEN.findall(text)
    digest = sha256(key.encode()).hexdigest()
    *split_hashes, sample_hash, form_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if (
        not text
        or sample_hash % 100 >= config.percent
        or any(sentinel in text for sentinel in config.marks)
    ):
        return doc_id, len(tokens), "plain", None, None, text
    start, end = sorted(split_hash % (len(tokens) + 1) for split_hash in split_hashes)
    parts = [
        "".join(part) for part in (tokens[:start], tokens[start:end], tokens[end:])
    ]
    prefix, middle, suffix = (
        sentinel + part for sentinel, part in zip(config.marks, parts)
    )
    form = "spm" if form_hash % 100 < config.spm_percent else "psm"
    output = (suffix + prefix if form == "spm" else prefix + suffix) + middle
    return doc_id, len(tokens), form, len(parts[0]), len(parts[1]), output


def edge_case_rows() -> list[tuple]:
    rng = random.Random(5)
    fragments = [
        "<",
        "<S",
        "P>",
        ">",
        "M",
        " ",
        "\n",
        "\x0b\t",
        "\xa0",
        "é",
        "🙂",
        "word",
        "\0",
        "⟦",
    ]
    texts = [None, "", " ", "a", " a ", "a <M> b", "⟦pre⟧"] * 6 + [
        generate_text(1, 100_000)
    ] * 4
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(600)]
    return [
        *enumerate(texts, -20),
        (None, "no id here"),
        (7, "same id"),
        (7, "same id"),
    ]


@pytest.mark.parametrize(
    "infilling",
    [InfillingConfig(), InfillingConfig(100, 50, 7, ("⟦pre⟧", "⟦middle⟧", "⟦s⟧"))],
)
def test_output_matches_reference_and_round_trips(spark, infilling):
    rows = edge_case_rows()
    infilled_df = fill_in_middle(documents(spark, rows), infilling)
    actual = sorted_rows(infilled_df, *COLUMNS)
    assert actual == sort_rows(reference_infill(*row, infilling) for row in rows)
    assert {row[2] for row in actual} == {"plain", "psm", "spm"}

    output = F.col("output")
    streamed_digest = piece_table.digest(
        F.col("pieces"), F.col("text"), infilling.sentinels
    )
    restored_df = infilled_df.select(
        "doc_id",
        restore_original_text(output, F.col("form"), infilling).alias("restored"),
        (streamed_digest == F.sha2(output, 256)).alias("same_digest"),
    )
    assert sorted_rows(restored_df) == sort_rows(
        (doc_id, text or "", True) for doc_id, text in rows
    )


def test_pieces_cover_text_exactly_once_without_shuffle(spark):
    docs_df = spark.range(50).select(
        F.col("id").alias("doc_id"), F.lit("één twee drie").alias("text")
    )
    infilled_df = fill_in_middle(docs_df, InfillingConfig(percent=100))
    assert "Exchange" not in infilled_df._jdf.queryExecution().executedPlan().toString()
    for (pieces,) in infilled_df.select("pieces").collect():
        text_pieces = [piece for piece in pieces if piece.buffer == piece_table.TEXT]
        covered_offsets = sorted(
            i
            for piece in text_pieces
            for i in range(piece.start, piece.start + piece.size)
        )
        assert (len(pieces), covered_offsets) == (6, list(range(15)))


def test_handles_empty_input_and_null_text(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []
    infilled_df = fill_in_middle(documents(spark, [(1, None)]))
    digest = piece_table.digest(F.col("pieces"), F.col("text"), b"").alias("digest")
    assert sorted_rows(infilled_df.select("n_tokens", "output", digest)) == [
        (0, "", sha256().hexdigest())
    ]


@pytest.mark.parametrize(
    "marks", [("a", "a", "b"), ("ab", "bc", "x"), ("##", "<m>", "<s>")]
)
def test_rejects_overlapping_sentinels(marks):
    with pytest.raises(UsageError, match="overlaps"):
        InfillingConfig(marks=marks)
