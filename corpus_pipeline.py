"""Corpus pipeline: language filtering, exact and near dedup, decontamination and tokenization.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

`DATA_DIR` contains `documents.parquet` and `benchmark.parquet`. Each stage reads the full output of
the previous stage and writes Parquet. All stages but the last preserve the `documents` schema.

Null and empty texts have no language and are dropped in the first stage; later stages treat them
as empty. Among exact or near duplicates, including repeated rows, the row with the smallest id is
kept (nulls last). Texts are never truncated, extra columns are passed through regardless of their
names, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.llm import tokenization
from fundamill.llm.decontamination import drop_contaminated, split_items
from fundamill.llm.exact_dedup import drop_exact_duplicates
from fundamill.llm.language_id import filter_by_language, learn_languages
from fundamill.llm.simhash import drop_near_duplicates
from fundamill.session import build_session
from fundamill.sources.store import Store


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on all labels and keep the confidently classified documents."""
    return filter_by_language(docs, learn_languages(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per SimHash cluster (three-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, split_items(Store(spark, sf_dir).read("benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece `ids`, with digests of the ids and the decoded text."""
    encoded_df = tokenization.encode(
        docs, tokenization.PieceModel.load(), round_trip=True
    )
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the token ids of the remaining documents.

    Each stage's output is written under its name in `output_dir`, which defaults to the cluster's
    shared directory. Rerunning with the same `output_dir` resumes after the last completed stage.
    """
    store = Store(spark, sf_dir, output_dir)
    docs = store.read("documents")
    for name, stage in STAGES:
        if not store.written_path(name):
            store.write(name, stage(spark, docs, sf_dir))
        docs = store.read(name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    folders = parser.parse_args()
    run(build_session(), folders.data_dir, folders.output_dir)
