from zlib import crc32

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fundamill.llm.tokenization import PieceModel
from tests.helpers import arrow_table, index_by_key, sorted_rows, stop_at_write
from tests.llm.corpus import documents, generate_text

ITEM = generate_text(1, 30)
STORY = generate_text(2, 20_000)


def write_input_documents(inputs, rows):
    docs_df = documents(inputs.spark, rows)
    docs_df.write.parquet(str(inputs.data_dir / "documents.parquet"))
    benchmark = arrow_table([(1, ITEM), (2, None)], "item_id BIGINT, text STRING")
    pq.write_table(benchmark, inputs.data_dir / "benchmark.parquet")
    return docs_df


def test_stages_drop_expected_rows_and_interrupted_run_resumes(inputs, monkeypatch):
    clean_texts = {
        1: STORY,
        2: generate_text(3, 80),
        3: generate_text(4, 80),
        None: generate_text(5, 80),
    }
    dropped_by_stage = {
        "language_id": {10: None, 11: "", 12: "12 34 !!"},
        "exact_dedup": {20: clean_texts[2].replace(" ", "\n")},
        "simhash_near_dedup": {30: STORY + " kato"},
        "benchmark_decontamination": {40: f"{generate_text(6, 300)} {ITEM}"},
    }
    remaining = clean_texts | {
        n: text for dropped in dropped_by_stage.values() for n, text in dropped.items()
    }
    docs_df = write_input_documents(
        inputs,
        [(n, text, "xx") for n, text in remaining.items()]
        + [(3, clean_texts[3], None)],
    )
    with stop_at_write("sentencepiece"):
        inputs.run(corpus_pipeline.run)
    for stage_name, dropped in dropped_by_stage.items():
        remaining = {n: text for n, text in remaining.items() if n not in dropped}
        assert inputs.store.read(stage_name).dtypes == docs_df.dtypes
        assert dict(inputs.written(stage_name, "doc_id", "text")) == remaining

    monkeypatch.setattr(corpus_pipeline, "learn_languages", pytest.fail)
    tokenizer = PieceModel.load().processor()
    assert index_by_key(inputs.run(corpus_pipeline.run), "doc_id", "ids") == {
        doc_id: tokenizer.encode(text, add_bos=True, add_eos=True)
        for doc_id, text in clean_texts.items()
    }


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 1, 1, 4]),
        ("exact_dedup", [None, 1, 2, 4]),
        ("simhash_near_dedup", [None, 1, 2, 4]),
        ("benchmark_decontamination", [None, 1, 1, 2, 3]),
        ("sentencepiece", [None, 1, 1, 2, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_normally_dropped_upstream(
    inputs, name, kept
):
    rows = [(1, STORY, "xx"), (1, STORY, "xx"), (None, generate_text(3, 80), None)]
    rows += [
        (2, None, "xx"),
        (3, "", None),
        (4, f"{generate_text(4, 80)} {ITEM}", "xx"),
    ]
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(
        inputs.spark, write_input_documents(inputs, rows), str(inputs.data_dir)
    )
    assert [doc_id for (doc_id,) in sorted_rows(result_df, "doc_id")] == kept


def test_empty_corpus_returns_no_rows(inputs):
    write_input_documents(inputs, [])
    assert inputs.run(corpus_pipeline.run).collect() == []


def test_learns_language_from_single_labeled_document_regardless_of_id(inputs):
    held_out_id = next(n for n in range(2, 99) if crc32(b"%d" % n) % 4 == 2)
    rows = [
        (1, STORY, "xx"),
        (held_out_id, generate_text(6, 80, "ка то ми ра су"), "yy"),
    ]
    filtered_df = corpus_pipeline.filter_languages(
        inputs.spark, write_input_documents(inputs, rows), "unused"
    )
    assert sorted_rows(filtered_df, "lang") == [("xx",), ("yy",)]
