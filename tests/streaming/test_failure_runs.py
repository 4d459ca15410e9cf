import random
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fundamill.errors import UsageError
from fundamill.streaming import failure_runs
from fundamill.streaming.failure_runs import Run, merge_runs
from fundamill.streaming.probes import stream_endpoint_status
from fundamill.streaming.sinks import UpsertTable
from tests.builders import at
from tests.helpers import assert_matches_sql, sorted_rows

PROBE = st.tuples(st.integers(0, 30), st.sampled_from([False] * 5 + [True]))


@given(st.lists(st.lists(PROBE, min_size=1), min_size=1), st.integers(1, 4))
def test_run_state_and_recounts_sum_to_failures_since_last_success(
    batches, max_retained
):
    all_probes, run, recounts = [], Run(), {}
    for batch in batches:
        probes = [
            ((time, i), ok) for i, (time, ok) in enumerate(batch, len(all_probes))
        ]
        all_probes += probes
        probe_runs = [
            Run(sort_key) if ok else Run(remembered=(sort_key,))
            for sort_key, ok in probes
        ]
        batch_run, _ = merge_runs(probe_runs, max_retained)
        run, needs_recount = merge_runs(
            [Run.from_columns(*run.columns()), batch_run], max_retained
        )
        assert run.last_ok == max(
            (sort_key for sort_key, ok in all_probes if ok), default=()
        )
        failures = sorted(
            sort_key for sort_key, _ in all_probes if sort_key > run.last_ok
        )
        assert list(run.remembered) == failures[-max_retained:]
        n_uncounted = len(failures) - len(run.remembered) - run.n_forgotten
        if needs_recount:
            assert n_uncounted >= recounts.get(run.last_ok, 1)
            recounts[run.last_ok] = n_uncounted
        assert n_uncounted == recounts.get(run.last_ok, 0)


def test_probe_history_is_read_only_when_success_falls_among_evicted_failures(inputs):
    def ingest_probes(failures: range, successes: list[int]) -> tuple[int, int]:
        outcomes = dict.fromkeys(failures, False) | dict.fromkeys(successes, True)
        rows = [(i, "192.0.2.1", "http", at(i), ok) for i, ok in outcomes.items()]
        inputs.put(endpoint_probes=rows * 2)
        with patch.object(
            UpsertTable, "read", autospec=True, side_effect=UpsertTable.read
        ) as read:
            status_df = inputs.run(stream_endpoint_status, remembered_failures=3)
        n_reads = sum("keys" in call.kwargs for call in read.call_args_list)
        return sorted_rows(status_df, "failures_since_ok")[0][0], n_reads

    assert ingest_probes(range(2, 22, 2), [1]) == (10, 0)
    assert ingest_probes(range(0), [7]) == (7, 1)
    assert ingest_probes(range(0, 32, 2), [3]) == (12, 0)
    assert ingest_probes(range(0), [27]) == (2, 0)


def test_endpoint_status_is_independent_of_arrival_order(inputs):
    rng = random.Random(5)
    hosts = [f"192.0.2.{max(rng.randrange(-6, 12), 0)}" for _ in range(600)]
    probes = [
        (probe_id, host, "http", at(rng.randrange(200)), rng.random() < 0.04)
        for probe_id, host in enumerate(hosts)
    ]
    for offset in range(0, 600, 200):
        inputs.put(
            endpoint_probes=probes[offset : offset + 200] + rng.sample(probes, 30)
        )
    status_df = inputs.run(stream_endpoint_status, remembered_failures=2)
    assert_matches_sql(status_df, "stream_endpoint_status", inputs.data_dir)


def test_endpoints_in_same_state_shard_keep_separate_runs(inputs):
    rng = random.Random(7)
    keys = [
        (f"192.0.2.{host}", protocol)
        for host in range(20)
        for protocol in ("http", "socks5")
    ]
    probes = [
        (probe_id, *rng.choice(keys), at(rng.randrange(200)), rng.random() < 0.15)
        for probe_id in range(400)
    ]
    inputs.put(endpoint_probes=probes[:350]).put(endpoint_probes=probes[340:])
    with patch.object(failure_runs, "STATE_SHARDS", 3, create=True):
        status_df = inputs.run(stream_endpoint_status, remembered_failures=2)
    assert_matches_sql(status_df, "stream_endpoint_status", inputs.data_dir)
    checkpoint_dir = f"{inputs.output_dir}/progress/endpoint_status"
    assert (
        inputs.spark.read.load(checkpoint_dir, "statestore", operatorId=0).count() == 3
    )


def test_remembered_failures_must_be_positive(inputs):
    with pytest.raises(UsageError, match="At least one"):
        inputs.run(stream_endpoint_status, remembered_failures=0)
