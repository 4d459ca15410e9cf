"""Synthetic documents for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_dataframe

# Names of the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row document group key rank first lines lost score label fingerprint held_out n_words ids "
    "leaks host path tokens count position outline partners n_chars running _salt odd.name"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("clash").alias(name) for name in CONFLICTING_COLUMNS])


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang]) rows, adding columns to test name collisions."""
    df = create_dataframe(spark, rows, "doc_id BIGINT, text STRING, lang STRING")
    return with_conflicting_columns(df.repartition(n_partitions))


def generate_text(
    seed: int, n_words: int, syllables: str = "ka to mi ra su ne lo vi pa du"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def sort_rows(rows) -> list[tuple]:
    """Sort tuples in ascending order with nulls first, matching `sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
