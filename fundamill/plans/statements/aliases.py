"""Alias suggestions that map unknown row labels to known metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.functions import statements as parse
from fundamill.functions.columns import evaluate_once, null_if_zero
from fundamill.operators import statements
from fundamill.operators.facts import YEAR_KEY
from fundamill.operators.keyed import last_per_key
from fundamill.plans.tables import read_financials
from fundamill.sources.schemas import METRICS
from fundamill.sources.store import Store

# Relative tolerance for matching values, since deliveries can contain small revisions.
VALUE_MATCH_TOLERANCE = 0.05
# Pseudocount of mismatches added to the match rate, since a few values can match by chance.
_SMOOTHING = 2
# The maximum score from name similarity alone, and the minimum score for a suggestion.
_TEXT_SIMILARITY_WEIGHT = 0.6
MIN_SCORE = 0.5


def _unknown_metric_cells(statement_tables: DataFrame) -> DataFrame:
    """Return the yearly cells of metrics not in `METRICS`, with the known metrics on their page."""
    sections = evaluate_once(F.transform("tables", parse.parse_table))
    known_metrics = F.array_intersect(
        parse.page_metrics(F.col("sections")), F.lit(METRICS)
    )
    column_index = parse.year_column_index(F.col("periods"), F.col("year"))
    amount = F.get("amounts", column_index)
    value = F.when(~parse.is_bad(amount), amount)
    return (
        statements.delivered_pages(statement_tables)
        .select("stock_id", sections.alias("sections"))
        .select("*", evaluate_once(known_metrics).alias("on_page"))
        .select("stock_id", "on_page", F.inline("sections"))
        .select("stock_id", "on_page", "periods", F.inline("rows"))
        .filter(~F.col("metric").isin(METRICS))
        .withColumn(
            "year", F.explode_outer(F.array_distinct(F.array_compact("periods.year")))
        )
        .select(*YEAR_KEY, "metric", "on_page", value.alias("value"))
    )


def text_similarity(left: Column, right: Column) -> Column:
    """Return the greater of normalized Levenshtein and token Jaccard similarity, from 0 to 1."""
    edit_similarity = 1 - F.levenshtein(left, right) / F.greatest(
        F.length(left), F.length(right)
    )
    tokens = F.split(left, "_"), F.split(right, "_")
    return F.greatest(
        edit_similarity,
        F.size(F.array_intersect(*tokens)) / F.size(F.array_union(*tokens)),
    )


def suggest_metric_aliases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest the equivalent known metric for each delivered metric that is not in `METRICS`.

    Candidates are scored by how often the values match the company's stored values, and by name
    similarity. Co-occurrence on a page lowers the score, since a metric isn't reported twice.
    `suggested_metric` is null if the best candidate scores below `MIN_SCORE`.
    """
    store = Store(spark, data_dir, output_dir)
    cells = _unknown_metric_cells(store.read("statement_tables"))
    value = null_if_zero(F.col("value"))
    stored_value = null_if_zero(F.col("stored"))
    pair_key = ["metric", "candidate"]
    # Stored values come from one of a company's two page variants, so a match on either counts.
    yearly_matches = (
        cells.join(read_financials(store), YEAR_KEY, "left")
        .unpivot(cells.columns, METRICS, "candidate", "stored")
        .groupBy(*pair_key, *YEAR_KEY)
        .agg(
            F.bool_or(
                F.abs(value - stored_value)
                <= VALUE_MATCH_TOLERANCE * F.abs(stored_value)
            ).alias("agrees"),
            F.bool_or(F.array_contains("on_page", F.col("candidate"))).alias("beside"),
        )
    )
    match_rate = F.col("n_agreeing") / (F.col("n_compared") + _SMOOTHING)
    # Down-weight name similarity when the values don't match.
    name_weight = (F.col("n_agreeing") + _SMOOTHING) / (
        F.col("n_compared") + _SMOOTHING
    )
    combined_score = 1 - (1 - match_rate) * (
        1 - _TEXT_SIMILARITY_WEIGHT * F.col("wording") * name_weight
    )
    scored = (
        yearly_matches.groupBy(*pair_key)
        .agg(
            F.count_distinct("stock_id").alias("n_securities"),
            F.count("agrees").alias("n_compared"),
            F.count_if("agrees").alias("n_agreeing"),
            F.avg(F.col("beside").cast("int")).alias("same_page_share"),
        )
        .withColumn("wording", text_similarity(*map(F.col, pair_key)))
        .withColumn("score", combined_score * (1 - F.col("same_page_share")))
    )
    best_candidates = last_per_key(scored, ["metric"], ["score", "candidate"])
    suggestion = F.when(F.col("score") >= MIN_SCORE, F.col("candidate"))
    return best_candidates.select(
        "metric",
        suggestion.alias("suggested_metric"),
        F.col("candidate").alias("closest_metric"),
        *best_candidates.drop(*pair_key).columns,
    )
