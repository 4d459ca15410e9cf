"""The malformed pages in these tests are synthetic."""

from unittest.mock import patch

from pyspark.sql import functions as F

from fundamill.operators import ordered
from fundamill.operators.facts import FACT_KEY
from fundamill.plans.pages import history, monitoring, recovery
from fundamill.plans.tables import read_facts
from fundamill.sources.store import Store
from tests.builders import (
    NOT_A_NUMBER,
    OUTDATED,
    STATEMENTS,
    at,
    consolidated,
    log,
    page,
    security,
    with_sales,
)
from tests.helpers import (
    assert_matches_sql,
    index_by_key,
    largest_partition_share,
    recorded_scans,
    sorted_rows,
    run_sql,
)

URL = consolidated("A")


def _put_refetches(inputs):
    first, restated, blank = (
        page(with_sales(sales, "1")) for sales in ("10", "11", "")
    )
    rejected = page(with_sales("99", "1") | NOT_A_NUMBER)
    responses = [
        (first,),
        (first,),
        (restated,),
        (blank,),
        (rejected,),
        (first, 503),
        (restated,),
        (first,),
    ]
    inputs.put(responses=log(*[(URL, *response) for response in responses])[::-1] * 2)


def test_fact_history_adds_version_only_when_reported_value_changes(inputs):
    _put_refetches(inputs)
    versions = inputs.run(history.fact_history).filter(
        "metric = 'sales' AND year = 2023"
    )
    assert sorted_rows(versions, "version", "value", "valid_from", "valid_to") == [
        (1, 10, at(1), at(3)),
        (2, 11, at(3), at(8)),
        (3, 10, at(8), None),
    ]


def test_reverted_page_counts_as_change_but_not_new_version(inputs):
    _put_refetches(inputs)
    assert sorted_rows(inputs.run(history.page_change_history)) == [
        (URL, 7, 4, 5, at(8))
    ]


EXPECTED_FACTS = {
    *[(2023, "sales", 1000), (2024, "sales", 1200), (2025, "sales", 1250)],
    *[
        (2023, "opm", 10),
        (2025, "opm", -2.5),
        (2022, "reserves", 50),
        (2023, "reserves", 65),
    ],
    *[(2023, "net_cash_flow", -5), (2024, "net_cash_flow", 7), (2023, "roce", 12)],
    *[(2024, "roce", 14), (2021, "no_of_shareholders", 123456)],
}


def _recover(inputs, pages: list[str]) -> list[set]:
    inputs.put(
        stock_base=[security(i) for i in range(len(pages))],
        responses=log(*[(consolidated(f"S{i}"), body) for i, body in enumerate(pages)]),
    )
    rows = sorted_rows(
        inputs.run(recovery.recover_broken_pages), "stock_id", "year", "metric", "value"
    )
    return [{row[1:] for row in rows if row[0] == i} for i in range(len(pages))]


def test_recovery_drops_only_corrupted_facts(inputs):
    headers, rows = STATEMENTS["ratios"]

    def facts_except(metric: str, *years: int) -> set:
        return {
            fact for fact in EXPECTED_FACTS if fact[1] != metric or fact[0] not in years
        }

    cases = [
        (NOT_A_NUMBER, facts_except("roce", 2023)),
        ({"ratios": None}, facts_except("roce", 2023, 2024)),
        ({"ratios": (headers, [["ROCE %", "14%"]])}, facts_except("roce", 2023, 2024)),
        (
            {"ratios": (headers, [*rows, ["Sales", "1000", "7"]])},
            facts_except("sales", 2024),
        ),
        ({"ratios": (None, rows)}, EXPECTED_FACTS),
        (
            {"ratios": (None, [["ROCE %", "1", "2", "3"]])},
            facts_except("roce", 2023, 2024),
        ),
        (OUTDATED, set()),
        ({}, set()),
    ]
    assert _recover(inputs, [page(overrides) for overrides, _ in cases]) == [
        facts for _, facts in cases
    ]
    inferred = inputs.store.read("recovered_facts").filter("year_inferred")
    assert sorted_rows(inferred, "stock_id", "metric") == [(4, "roce")] * 2


def test_truncated_pages_never_yield_incorrect_facts(inputs):
    full_page = page()
    offsets = range(full_page.index("profit-loss"), full_page.index("yearly-shp"))
    recovered = _recover(inputs, [full_page[:offset] for offset in offsets])
    assert all(facts <= EXPECTED_FACTS for facts in recovered)
    assert len(recovered[-1]) == len(EXPECTED_FACTS) - 1


def test_independently_recovered_facts_match_stored_facts(spark, samples):
    store = Store(spark, str(samples / "sf0.1"))
    stored = (
        read_facts(store).withColumnRenamed("value", "stored").filter("stored <> 0")
    )
    joined = recovery.recover_broken_pages(spark, store.data_dir).join(stored, FACT_KEY)
    match_rates = joined.groupBy("year_inferred").agg(
        F.expr("avg(int(value = stored))")
    )
    # Some mismatches are expected because pages restate some values.
    assert [rate > 0.9 for _, rate in sorted_rows(match_rates)] == [True, True]


def test_layout_drift_flags_layout_changes_and_ignores_value_changes(inputs):
    baseline = [
        page(),
        page(OUTDATED, sector="Banks"),
        page().replace('"', "'") + "<!-- <p id=x> -->",
    ]
    restyled = page().replace("data-table wide", "data-table in-millions")
    renamed = page().replace("yearly-shp", "annual-shp")
    fetches = [
        *[(body, -60) for body in baseline],
        (baseline[0], 0),
        (restyled, 0),
        (renamed, -30),
    ]
    rows = [(i, URL, 200, body, at(days=day)) for i, (body, day) in enumerate(fetches)]
    layouts = inputs.put(responses=rows * 2).run(monitoring.page_layout_drift)
    assert index_by_key(
        layouts, "added", "n_pages", "is_new", "removed", "missing_anchors"
    ) == {
        "": (4, False, "", ""),
        "table.in-millions": (1, True, "table.wide", ""),
        "div#annual-shp": (1, False, "div#yearly-shp", "div#yearly-shp"),
    }
    assert sorted_rows(layouts, "new_landmarks") == [
        ("",),
        ("",),
        ("table.in-millions",),
    ]


def _assert_heavy_urls_found(result, data_dir):
    exact_counts = run_sql(
        """SELECT fetched_at::DATE AS day, url, count(*) AS count,
               sum(count(*)) OVER (PARTITION BY day)::BIGINT AS total
           FROM responses WHERE status IS DISTINCT FROM 200 GROUP BY day, url""",
        data_dir,
    )
    reported = {row[:2]: row[2:] for row in sorted_rows(result)}
    for day, url, count, total in (row.values() for row in exact_counts.to_pylist()):
        if (day, url) in reported:
            n_failures, estimate = reported.pop((day, url))
            assert n_failures == total
            assert count >= 0.005 * total >= abs(estimate - count)
        else:
            assert count < 0.01 * total
    assert not reported


def test_approx_failing_urls_on_sample_tables(spark, samples):
    data_dir = samples / "sf0.1"
    _assert_heavy_urls_found(
        monitoring.approx_failing_urls(spark, str(data_dir)), data_dir
    )


def test_approx_failing_urls_when_cardinality_exceeds_sketch_capacity(inputs):
    for part in range(3):
        urls = [
            f"heavy {size}" for size in (50, 100, 160, 230, 5000) for _ in range(size)
        ]
        urls += [f"rare {part} {i}" for i in range(15_000)]
        inputs.put(
            responses=[
                (part * 10**6 + n, url, None, None, at()) for n, url in enumerate(urls)
            ]
        )
    _assert_heavy_urls_found(
        inputs.run(monitoring.approx_failing_urls), inputs.data_dir
    )


def test_malformed_pages_do_not_trigger_layout_alert(inputs):
    malformed = [
        page()[:1500],
        None,
        "<html><p class=sorry></html>",
        page({"ratios": None}),
    ]
    rows = [(i, URL, 200, body, at()) for i, body in enumerate(malformed, 1)]
    inputs.put(responses=[(0, URL, 200, page(), at(days=-60)), *rows])
    layouts = inputs.run(monitoring.page_layout_drift)
    assert sorted_rows(
        layouts, "is_damage", "n_pages", "missing_anchors", "is_new"
    ) == [
        (False, 1, "", False),
        (True, 1, "section#ratios", False),
        (True, 3, "", False),
    ]


def test_only_log_with_redesigned_pages_triggers_layout_alert(spark, samples):
    data_dir = str(samples / "sf0.01")
    assert monitoring.page_layout_drift(spark, data_dir).filter("is_new").isEmpty()
    assert (
        not monitoring.preview_layout_drift(spark, data_dir).filter("is_new").isEmpty()
    )


def test_fact_history_avoids_partition_skew_for_frequently_changing_page(
    inputs, many_partitions
):
    bodies = [
        f"{page(with_sales(str(n // 3), '1'))}<!-- request {n} -->" for n in range(300)
    ]
    inputs.put(responses=log(*[(URL, body) for body in bodies]))
    with patch.object(
        ordered, "materialize", wraps=ordered.materialize
    ) as materialize_spy:
        versions = inputs.run(history.fact_history).filter(
            "metric = 'sales' AND year = 2023"
        )
    assert largest_partition_share(materialize_spy.call_args.args[0]) < 0.25
    assert sorted_rows(versions, "version", "value", "valid_from", "valid_to") == [
        (n + 1, n, at(3 * n + 1), at(3 * n + 4) if n < 99 else None) for n in range(100)
    ]


def test_short_histories_shuffle_pages_but_not_facts(inputs):
    _put_refetches(inputs)
    with recorded_scans("Exchange") as shuffles:
        versions = inputs.run(history.fact_history)
    assert (
        shuffles
        and [node.columns for node in shuffles if "metric" in node.columns] == []
    )
    assert_matches_sql(versions, "fact_history", inputs.data_dir)


def test_version_spans_chunks_with_repeated_or_missing_values(inputs):
    sales = ["1", "2", "2", "2", "", "", "2", "1", "3"]
    bodies = [page(with_sales(value, str(n))) for n, value in enumerate(sales)]
    responses = [(URL, body) for body in bodies] + [
        (consolidated("FEW"), body) for body in bodies[:2]
    ]
    with patch.object(history, "PAGES_PER_STRETCH", 2):
        versions = inputs.put(responses=log(*responses) * 2).run(history.fact_history)
    versions = versions.filter("metric = 'sales' AND year = 2023")
    assert sorted_rows(versions.drop("year", "metric")) == sorted(
        [
            (URL, 1, 1, at(1), at(2)),
            (URL, 2, 2, at(2), at(8)),
            (URL, 3, 1, at(8), at(9)),
            (URL, 4, 3, at(9), None),
            (consolidated("FEW"), 1, 1, at(10), at(11)),
            (consolidated("FEW"), 2, 2, at(11), None),
        ]
    )
