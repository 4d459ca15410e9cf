"""Track each endpoint's consecutive failures since its last success in Spark's state store.

Probes arrive out of order, so a late success can split a run of failures. The state tracks the most
recent failures individually and summarizes older ones as a count and bounds. This handles every
case except a success that falls among the older failures, which is flagged for a recount.
"""

import json
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENDPOINT_KEY = ["endpoint", "protocol"]
MAX_TRACKED_FAILURES = 64
# A state entry's round trip to Python takes milliseconds, far longer than updating a summary, so
# endpoints are hashed into this many entries. A stream can't be resumed with a different value.
STATE_SHARDS = 2048

# (probe time in microseconds, probe id). The empty tuple sorts before all other keys.
ProbeOrderKey = tuple[int, ...]

_KEY_SCHEMA = "endpoint STRING, protocol STRING"
_RUN_SCHEMA = "last_ok ARRAY<LONG>, remembered ARRAY<LONG>, forgotten ARRAY<LONG>, n_forgotten LONG"
_UPDATE_SCHEMA = (
    "last_ok ARRAY<LONG>, last ARRAY<LONG>, n_counted LONG, needs_recount BOOLEAN"
)


class Run(NamedTuple):
    """The last success and subsequent failures for a subset of one endpoint's probes."""

    last_ok: ProbeOrderKey = ()
    remembered: tuple[ProbeOrderKey, ...] = ()
    """The most recent failures, in ascending order."""
    forgotten: tuple[ProbeOrderKey, ...] = ()
    """Lower and upper bounds of the older, evicted failures, if any."""
    n_forgotten: int = 0
    """The number of evicted failures, excluding those covered by a recount."""

    @classmethod
    def from_columns(cls, last_ok, remembered, forgotten, n_forgotten) -> "Run":
        """Deserialize a run from the output of `columns`."""
        paired = (
            tuple(zip(*[map(int, values)] * 2)) for values in (remembered, forgotten)
        )
        return cls(tuple(map(int, last_ok)), *paired, int(n_forgotten))

    def columns(self) -> tuple:
        """Serialize the fields, flattening each sequence of order keys into a list of integers."""
        fields = (self.last_ok,), self.remembered, self.forgotten
        return (
            *([value for key in field for value in key] for field in fields),
            self.n_forgotten,
        )


def merge_runs(runs: Iterable[Run], n_remembered: int) -> tuple[Run, bool]:
    """Merge partial runs, returning the combined run and whether its failures need a recount."""
    runs = list(runs)
    last_ok = max(run.last_ok for run in runs)
    failures = sorted(key for run in runs for key in run.remembered if key > last_ok)
    evicted = failures[:-n_remembered]
    remembered = tuple(failures[-n_remembered:])
    active_runs = [run for run in runs if run.forgotten and run.forgotten[-1] > last_ok]
    bounds = [*evicted, *(bound for run in active_runs for bound in run.forgotten)]
    if not bounds:
        return Run(last_ok, remembered), False
    if min(bounds) < last_ok:
        return Run(last_ok, remembered, (last_ok, max(bounds))), True
    n_evicted = len(evicted) + sum(run.n_forgotten for run in active_runs)
    return Run(last_ok, remembered, (min(bounds), max(bounds)), n_evicted), False


def _preaggregate_runs(
    n_remembered: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate each Arrow batch to one run per endpoint, so hot keys shuffle only a few rows."""
    types = [pa.string()] * 2 + [pa.list_(pa.int64())] * 3 + [pa.int64()]
    for batch in filter(len, batches):
        columns = *batch.select([*ENDPOINT_KEY, "ok", "probe_id"]), batch[
            "probed_at"
        ].cast("int64")
        runs = defaultdict(list)
        for *key, ok, probe_id, probed_at in zip(
            *(column.to_pylist() for column in columns)
        ):
            order_key = probed_at, probe_id
            runs[*key].append(
                Run(last_ok=order_key) if ok else Run(remembered=(order_key,))
            )
        rows = [
            (*key, *merge_runs(group, n_remembered)[0].columns())
            for key, group in runs.items()
        ]
        yield pa.record_batch(
            list(map(pa.array, zip(*rows), types)), [*ENDPOINT_KEY, *Run._fields]
        )


def _update_state(
    n_remembered: int, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge incoming runs into one shard's state, which is stored as a JSON list of rows."""
    state_rows = json.loads(state.get[0]) if state.exists else []
    stored = {
        (endpoint, protocol): columns for endpoint, protocol, columns in state_rows
    }
    runs, recount_after = {}, {}
    for batch in batches:
        for endpoint, protocol, *columns, _ in batch.to_numpy():
            key = endpoint, protocol
            if key not in runs:
                runs[key] = Run.from_columns(*stored[key]) if key in stored else Run()
            runs[key], needs_recount = merge_runs(
                [runs[key], Run.from_columns(*columns)], n_remembered
            )
            if needs_recount:
                recount_after[key] = runs[key].last_ok
    stored |= {key: run.columns() for key, run in runs.items()}
    state.update((json.dumps([(*key, columns) for key, columns in stored.items()]),))
    updates = [
        {
            **dict(zip(ENDPOINT_KEY, key)),
            "last_ok": list(run.last_ok),
            "last": list(max([run.last_ok, *run.remembered])),
            "n_counted": len(run.remembered) + run.n_forgotten,
            "needs_recount": recount_after.get(key) == run.last_ok,
        }
        for key, run in runs.items()
    ]
    yield pd.DataFrame(updates, dtype=object)


def _micros_to_timestamp(microseconds: Column) -> Column:
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01'")
        + F.lit(timedelta(microseconds=1)) * microseconds
    )


def track_runs(
    probes: DataFrame, n_remembered: int = MAX_TRACKED_FAILURES
) -> DataFrame:
    """Emit one row per updated endpoint for each micro-batch of a deduplicated probe stream.

    Each row has the key, `is_working`, `last_probed_at`, `last_ok_at`, `last_ok_id` and
    `n_counted`, the number of failures since that success. Once a row has `needs_recount` set,
    `n_counted` is low by a fixed offset until the next recount or success; the caller must add it.
    """
    partial_runs = probes.mapInArrow(
        partial(_preaggregate_runs, n_remembered), f"{_KEY_SCHEMA}, {_RUN_SCHEMA}"
    )
    sharded = partial_runs.withColumn(
        "shard", F.pmod(F.xxhash64(*ENDPOINT_KEY), STATE_SHARDS)
    )
    updates = sharded.groupBy("shard").applyInPandasWithState(
        lambda _, batches, state: _update_state(n_remembered, batches, state),
        outputStructType=f"{_KEY_SCHEMA}, {_UPDATE_SCHEMA}",
        stateStructType="runs STRING",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return updates.select(
        *ENDPOINT_KEY,
        (F.col("n_counted") == 0).alias("is_working"),
        _micros_to_timestamp(F.get("last", 0)).alias("last_probed_at"),
        _micros_to_timestamp(F.get("last_ok", 0)).alias("last_ok_at"),
        F.get("last_ok", 1).alias("last_ok_id"),
        "n_counted",
        "needs_recount",
    )
