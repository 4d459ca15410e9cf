"""Simulate a series of daily refresh runs, computing all days in a single batch.

A run depends on earlier runs only through the date on which each security was last stored. Once
every page has a verdict, a security's entire run history is therefore a fold over one short array.
Arrays and windows here hold at most one entry per day.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundamill.functions.columns import evaluate_once
from fundamill.functions.statements import ACCEPTED, DOUBTFUL
from fundamill.functions.urls import CONSOLIDATED, STANDALONE, VARIANTS
from fundamill.operators import responses
from fundamill.operators.facts import FACT_KEY
from fundamill.operators.statements import BAD_STATUS, NO_RESPONSE
from fundamill.operators.worklist import REFRESH_AFTER

# The scheduled time of day for every run.
RUN_TIME = timedelta(hours=12)
RUN_KEY = ["run_date", "stock_id"]


def get_response_arrivals(
    entries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return responses that are a company URL's latest in some run, with the first `run_date`."""
    last_run_before_fetch = (
        F.col("fetched_at") - F.lit(RUN_TIME + timedelta.resolution)
    ).cast("date")
    run_date = F.greatest(F.date_add(last_run_before_fetch, 1), F.lit(start_date))
    arrivals = responses.with_symbol_and_variant(entries).withColumn(
        "run_date", run_date
    )
    return responses.newest(
        arrivals.filter(F.col("run_date") <= end_date), ["url", "run_date"]
    )


def build_outcome_timelines(arrivals: DataFrame, end_date: date) -> DataFrame:
    """Build each `symbol`'s `spans`: ranges of `days` on which a run would have the same outcome.

    Expects the output of `get_response_arrivals` with a `verdict` for each page.
    """
    result = (
        F.when(responses.is_ok(), F.col("verdict"))
        .otherwise(BAD_STATUS)
        .alias("result")
    )
    symbol_window = Window.partitionBy("symbol").orderBy("run_date")

    def forward_fill_result(variant: str) -> Column:
        daily_result = F.max(
            F.when(F.col("variant") == variant, F.struct("response_id", result))
        )
        return F.last(daily_result, ignorenulls=True).over(symbol_window).alias(variant)

    use_fallback = F.col(CONSOLIDATED)["result"].eqNullSafe(DOUBTFUL)
    selected = F.when(use_fallback, F.col(STANDALONE)).otherwise(F.col(CONSOLIDATED))
    span_end = F.coalesce(
        F.date_sub(F.lead("run_date").over(symbol_window), 1), F.lit(end_date)
    )
    span = F.struct(
        F.sequence("run_date", "until").alias("days"),
        F.when(use_fallback, STANDALONE).otherwise(CONSOLIDATED).alias("variant"),
        F.coalesce(selected["result"], F.lit(NO_RESPONSE)).alias("outcome"),
        selected["response_id"].alias("response_id"),
    )
    return (
        arrivals.repartition("symbol")
        .groupBy("symbol", "run_date")
        .agg(*map(forward_fill_result, VARIANTS), span_end.alias("until"))
        .groupBy("symbol")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )


def get_due_runs(
    securities: DataFrame, timelines: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return a row per `run_date` and due security, with `variant`, `outcome` and `response_id`.

    Expects the output of `build_outcome_timelines`, and securities whose `due_on` is the date they
    first become due (null means never).
    """
    refresh_days = REFRESH_AFTER.days

    def is_due(day: Column, stored_dates: Column) -> Column:
        is_fresh = F.exists(
            stored_dates, lambda d: F.datediff(day, d).between(1, refresh_days - 1)
        )
        return (day >= F.col("due_on")) & ~is_fresh

    def append_if_due(acc: Column, day: Column) -> Column:
        return F.when(is_due(day, acc), F.array_append(acc, day)).otherwise(acc)

    spans = F.coalesce("spans", F.array())
    all_days = F.sequence(F.lit(start_date), F.lit(end_date))
    no_response_span = F.struct(
        F.array_except(all_days, F.flatten(spans["days"])).alias("days"),
        F.lit(CONSOLIDATED).alias("variant"),
        F.lit(NO_RESPONSE).alias("outcome"),
        F.lit(None).cast("bigint").alias("response_id"),
    )
    accepted_days = F.flatten(
        F.filter(spans, lambda span: span["outcome"] == ACCEPTED)["days"]
    )
    stored_dates = F.aggregate(
        accepted_days, F.array().cast("array<date>"), append_if_due
    )
    due_days = F.filter("days", lambda day: is_due(day, F.col("stored_on")))
    return (
        securities.join(timelines, "symbol", "left")
        .withColumn("stored_on", evaluate_once(stored_dates))
        .select(
            "stock_id",
            "due_on",
            "stored_on",
            F.inline(F.array_prepend(spans, no_response_span)),
        )
        .select(F.explode(due_days).alias("run_date"), "*")
        .select(*RUN_KEY, "variant", "outcome", "response_id")
    )


def filter_changed_page_runs(runs: DataFrame) -> DataFrame:
    """Keep the accepted runs whose page `digest` differs from that of the security's previous run.

    The other runs rewrite identical facts, so they produce no inserts or updates.
    """
    previous = F.lag("digest").over(Window.partitionBy("stock_id").orderBy("run_date"))
    return (
        runs.withColumn("earlier", previous)
        .filter("NOT digest <=> earlier")
        .drop("earlier")
    )


def count_changes(incoming_facts: DataFrame, existing_facts: DataFrame) -> DataFrame:
    """Count the facts inserted and updated by each run in `incoming_facts`."""
    previous = F.lag("value").over(Window.partitionBy(*FACT_KEY).orderBy("run_date"))
    # Existing facts have a null `run_date`, so they sort before all runs.
    return (
        incoming_facts.unionByName(existing_facts, allowMissingColumns=True)
        .withColumn("earlier", previous)
        .dropna(subset="run_date")
        .groupBy(*RUN_KEY)
        .agg(
            F.count_if(F.col("earlier").isNull()).alias("n_inserted"),
            F.count_if(F.col("earlier") != F.col("value")).alias("n_updated"),
        )
    )
