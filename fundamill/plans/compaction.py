"""Table compaction for an output directory."""

from pyspark.sql import DataFrame, SparkSession

from fundamill.operators import facts, responses
from fundamill.sources.schemas import FACTS, NEWEST_RESPONSES, REJECTED_RESPONSES
from fundamill.sources.store import Store


def compact_tables(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Compact tables by rewriting them with the incremental parts from daily jobs merged in.

    Parts are merged on every read, so run this periodically. Facts are clustered by `stock_id`, and
    verdicts for superseded pages are dropped. Query results are unaffected. Returns the compacted
    tables and the number of parts each had.
    """
    store = Store(spark, data_dir, output_dir)

    def drop_stale_verdicts(verdicts_df: DataFrame) -> DataFrame:
        return verdicts_df.distinct().join(
            store.read(NEWEST_RESPONSES), "response_id", "left_semi"
        )

    transforms = {
        "stock_base": lambda df: df,
        "page_archive": lambda df: df,
        FACTS: facts.clustered,
        NEWEST_RESPONSES: responses.newest,
        REJECTED_RESPONSES: drop_stale_verdicts,
    }
    part_counts = {
        table: count for table in transforms if (count := store.n_parts(table))
    }
    for table in part_counts:
        store.write(table, transforms[table](store.read(table)))
    return spark.createDataFrame(part_counts.items(), "table STRING, n_parts INT")
