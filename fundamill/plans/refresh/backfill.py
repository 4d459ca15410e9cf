"""Backfill of the fact table and page archive using only the fetch log."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.errors import UsageError
from fundamill.functions.statements import ACCEPTED
from fundamill.operators import daily_runs, facts, responses, statements, worklist
from fundamill.operators.daily_runs import RUN_KEY
from fundamill.operators.keyed import KeySet, last_per_key
from fundamill.operators.skew import estimate_task_count
from fundamill.settings import AS_OF, FIRST_FETCH_DAY
from fundamill.sources.fetch_log import FetchLog
from fundamill.sources.folders import materialize
from fundamill.sources.schemas import FACTS, LEDGER
from fundamill.sources.store import Store

# Single-row checkpoint: the `last_day` whose runs are written to both the facts and the archive.
PROGRESS_TABLE = "backfill_progress"


def _accepted_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col("outcome") == ACCEPTED)


def _accepted_stock_ids(runs: DataFrame) -> KeySet:
    return KeySet.of(_accepted_runs(runs).select("stock_id").distinct())


class _Backfill:
    """Backfills date ranges within one calendar year, since validation depends on the year."""

    def __init__(self, store: Store):
        self.store, self.log = store, FetchLog(store)
        self.done: date | None = None
        if store.written_path(PROGRESS_TABLE):
            self.done = store.read(PROGRESS_TABLE).first().last_day

    def run(self, first_day: date, last_day: date) -> None:
        """Compute the runs for a date range, record them in the ledger, then apply them."""
        securities = self._securities(first_day)
        arrivals = daily_runs.get_response_arrivals(
            self.log.entries, first_day, last_day
        )
        arrivals = materialize(arrivals.join(securities, "symbol", "left_semi"))
        pages = self._judge(self.log.read(arrivals.filter(responses.is_ok())), last_day)
        validated = arrivals.join(
            pages.select("response_id", "page.verdict"), "response_id", "left"
        )
        timelines = daily_runs.build_outcome_timelines(validated, last_day)
        runs = materialize(
            daily_runs.get_due_runs(securities, timelines, first_day, last_day)
        )
        incoming_facts, n_partitions = self._supplied(runs, pages)
        stored_facts = self._stored(_accepted_stock_ids(runs)).repartition(
            n_partitions, "stock_id"
        )
        change_counts = daily_runs.count_changes(incoming_facts, stored_facts)
        ledger_rows = runs.join(change_counts, RUN_KEY, "left").fillna(
            0, ["n_inserted", "n_updated"]
        )
        self.store.write(LEDGER, ledger_rows, part=True)
        self._carry_out(runs, incoming_facts, last_day)

    def finish_entered_runs(self) -> None:
        """Apply any pending runs that an interrupted backfill already recorded in the ledger."""
        if self.store.written_path(LEDGER):
            runs = self.store.read(LEDGER)
            runs = runs.filter(F.col("run_date") > self.done) if self.done else runs
            if last_day := runs.agg(F.max("run_date")).first()[0]:
                pages = self._judge(self.log.read_ids(_accepted_runs(runs)), last_day)
                incoming_facts, _ = self._supplied(runs, pages)
                self._carry_out(runs, incoming_facts, last_day)

    def _carry_out(
        self, runs: DataFrame, incoming_facts: DataFrame, last_day: date
    ) -> None:
        """Upsert the facts, archive the pages, then advance the checkpoint. This is idempotent."""
        store = self.store
        is_incremental = self.done is not None
        latest_facts = incoming_facts.groupBy(*facts.FACT_KEY).agg(
            F.max_by("value", "run_date").alias("value")
        )
        stock_ids = _accepted_stock_ids(runs)
        merged = facts.merge_facts(self._stored(stock_ids), latest_facts, stock_ids)
        store.write(FACTS, merged, part=is_incremental)

        latest_runs = last_per_key(_accepted_runs(runs), ["stock_id"], ["run_date"])
        bodies = (
            self.log.read_ids(latest_runs).dropDuplicates(["response_id"]).hint("merge")
        )
        archive = latest_runs.join(bodies, "response_id").select(
            "stock_id", "body", "run_date"
        )
        store.write(
            "page_archive",
            archive.toDF("stock_id", "html", "modifiedon"),
            part=is_incremental,
        )
        single_row = store.spark.range(1, numPartitions=1)
        store.write(
            PROGRESS_TABLE, single_row.select(F.lit(last_day).alias("last_day"))
        )
        self.done = last_day

    def _securities(self, first_day: date) -> DataFrame:
        securities = self.store.read("stock_base").select("stock_id", "symbol")
        if not self.done:
            return securities.withColumn("due_on", F.lit(first_day))
        stale_on = F.date_add("modifiedon", worklist.REFRESH_AFTER.days)
        with_dates = worklist.with_page_dates(
            securities, self.store.read("page_archive")
        )
        return with_dates.withColumn(
            "due_on", F.when(F.col("has_page"), stale_on).otherwise(first_day)
        )

    def _stored(self, stock_ids: KeySet) -> DataFrame:
        """Read the facts backfilled so far for the given securities."""
        if not self.done:
            return self.store.empty(FACTS)
        return self.store.read(FACTS, pick=stock_ids.among)

    @staticmethod
    def _judge(fetched: DataFrame, day: date) -> DataFrame:
        validated = responses.with_body_results(
            responses.response_digests(fetched),
            fetched,
            lambda bodies: statements.parse_and_validate_html(bodies, "body", day.year),
        )
        return materialize(validated.select("response_id", "digest", "page"))

    @staticmethod
    def _supplied(runs: DataFrame, pages: DataFrame) -> tuple[DataFrame, int]:
        """Return the facts from accepted runs whose page changed, and their partition count.

        Pages are repartitioned by `stock_id` first, so comparing their facts needs no shuffle.
        """
        accepted = _accepted_runs(runs).join(pages.drop("page"), "response_id")
        changed_runs = materialize(
            daily_runs.filter_changed_page_runs(accepted).select(
                *RUN_KEY, "response_id"
            )
        )
        n_partitions = estimate_task_count(
            runs.sparkSession, changed_runs.count() * statements.FACTS_PER_PAGE
        )
        with_pages = changed_runs.join(pages.hint("merge"), "response_id")
        repartitioned = with_pages.repartition(n_partitions, "stock_id")
        return (
            statements.yearly_facts(repartitioned, RUN_KEY).drop("is_reported"),
            n_partitions,
        )


def backfill_refreshes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = FIRST_FETCH_DAY,
    last_day: date = AS_OF.date(),
) -> DataFrame:
    """Rebuild the fact table and page archive by simulating a daily refresh at noon.

    Each run sees only the responses fetched by then. The first starts from empty tables, so the
    result replaces any stored facts and pages. Returns `refresh_ledger`: one row per run and due
    security, with its outcome and the counts of inserted and updated facts.

    Subsequent calls resume after the last completed day. The ledger acts as a write-ahead log for
    `yearly_facts` and then `page_archive`, so an interruption never affects the counts.
    """
    if first_day > last_day:
        raise UsageError(
            f"The first day {first_day} lies after the last day {last_day}."
        )
    store = Store(spark, data_dir, output_dir)
    backfill = _Backfill(store)
    backfill.finish_entered_runs()
    for year in range(first_day.year, last_day.year + 1):
        start = max(
            first_day, date(year, 1, 1), (backfill.done or date.min) + timedelta(days=1)
        )
        if start <= (end := min(last_day, date(year, 12, 31))):
            backfill.run(start, end)
    return store.read(LEDGER)
