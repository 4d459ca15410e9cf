import random
import re
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from fundamill.llm import chat
from fundamill.llm.queries import compute_conversation_digests
from tests.helpers import create_dataframe, sorted_rows
from tests.llm.corpus import with_conflicting_columns

# Synthetic fragments that mimic the chat template's delimiters and escape sequences.
ESCAPING_EDGE_CASES = [
    "### ",
    "assistant:\n",
    "</turn>\n",
    "#",
    "\\",
    r"\b",
    r"\h",
    r"\e",
    "</turn",
    "é🙂n",
]


def turns(spark, rows):
    df = create_dataframe(
        spark, rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )
    return with_conflicting_columns(df.repartition(3))


def collect_windows(windows_df) -> list:
    text = F.col("text")
    columns = {
        "turns": chat.parse_turns(text),
        "targets": chat.extract_targets(text, "loss_spans"),
    }
    return windows_df.withColumns(columns).orderBy("conv_id", "token_offset").collect()


def test_splits_conversation_into_overlapping_windows(spark):
    roles = ["system"] + ["user", "assistant"] * 3
    rows = [(1, 10 * i, role, f"t{i}") for i, role in enumerate(roles)]
    windows = collect_windows(
        chat.format_windows(turns(spark, rows), 5, 2, lambda _: F.lit(1))
    )
    assert [[turn.text for turn in window.turns] for window in windows] == [
        ["t0", "t1", "t2", "t3", "t4"],
        ["t0", "t3", "t4", "t5", "t6"],
    ]
    assert [(w.n_tokens, w.n_repeated, w.targets) for w in windows] == [
        (5, 0, ["t2", "t4"]),
        (5, 3, ["t6"]),
    ]
    assert windows[0].text.startswith("### system:\nt0</turn>\n### user:\nt1</turn>\n")


@pytest.mark.parametrize(("budget", "history"), [(300, 90), (200, 0), (40, 500)])
def test_windows_fit_token_budget_and_cover_each_turn_once(
    spark, many_partitions, budget, history
):
    rng, conversations = random.Random(budget), {}
    for conv_id, n_turns in enumerate([600, 1, *range(20)]):
        roles = ["system"] * (conv_id % 3 != 2) + ["user", "assistant"] * n_turns
        sizes = rng.choices([0, 2, 8, 120], [2, 9, 9, 1], k=len(roles))
        conversations[conv_id] = [
            (role, "".join(rng.choices(ESCAPING_EDGE_CASES, k=size)))
            for role, size in zip(roles, sizes)
        ]
    rows = [
        (c, n, *turn)
        for c, messages in conversations.items()
        for n, turn in enumerate(messages)
    ]
    default_windows, range_split_windows = (
        collect_windows(
            chat.format_windows(
                turns(spark, rows), budget, history, F.length, long_bytes
            )
        )
        for long_bytes in (chat.LONG_CONVERSATION_BYTES, 2000)
    )
    assert default_windows == range_split_windows
    assert {window.conv_id for window in default_windows} == {row[0] for row in rows}
    total_history_turns = 0
    for conv_id, windows in groupby(default_windows, lambda window: window.conv_id):
        messages, offset = conversations[conv_id], 0
        has_system = messages[0][0] == "system"
        for window in windows:
            sizes = [
                len(turn + chat.TURN_END)
                for turn in window.text.split(chat.TURN_END)[:-1]
            ]
            repeated_turns, new_turns = (
                window.turns[: window.n_repeated],
                window.turns[window.n_repeated :],
            )
            assert new_turns and new_turns == messages[offset : offset + len(new_turns)]
            assert window.targets == [
                text for role, text in new_turns if role == "assistant"
            ]
            if offset:
                n_history_turns = len(repeated_turns) - has_system
                assert (
                    repeated_turns
                    == messages[:has_system]
                    + messages[offset - n_history_turns : offset]
                )
                assert sum(sizes[has_system : len(repeated_turns)]) <= history
                total_history_turns += n_history_turns
            overflow_allowed = (
                len(sizes) <= 1 + has_system or has_system and sizes[0] > budget / 2
            )
            assert window.n_tokens == sum(sizes) and (
                sum(sizes) <= budget or overflow_allowed
            )
            offset += len(new_turns)
        assert offset == len(messages)
    assert (total_history_turns > 100) == (history == 90)


@pytest.mark.parametrize("long_bytes", [0, 10_000, 2 << 20])
def test_handles_nulls_ties_and_long_texts(spark, long_bytes):
    long_text = "word " * 200_000
    rows = [(1, None, "user", "last"), (1, 0, "user", None), (1, 0, "assistant", "tie")]
    rows += [
        (1, 0, "assistant", "tie"),
        (1, 1, None, "no role"),
        (1, 2, "odd:\n###", "role"),
    ]
    rows += [(None, 0, "user", "no id"), (None, 1, "assistant", long_text)]
    windows = collect_windows(
        chat.format_windows(turns(spark, rows), long_bytes=long_bytes)
    )
    assert [(w.conv_id, w.targets) for w in windows] == [
        (None, []),
        (None, [long_text]),
        (1, ["tie", "tie"]),
    ]
    assert windows[2].turns == [
        ("user", ""),
        *[("assistant", "tie")] * 2,
        ("", "no role"),
        ("odd:\n###", "role"),
        ("user", "last"),
    ]


def test_short_conversations_shuffle_once_and_long_ones_span_partitions(
    spark, many_partitions
):
    conv_id = (
        F.when(F.col("id") < 3000, -1).otherwise(F.col("id") % 500).alias("conv_id")
    )
    message_columns = F.lit("user").alias("role"), F.lit("word " * 50).alias("text")
    turns_df = spark.range(9000).select(
        conv_id, F.col("id").alias("turn"), *message_columns
    )
    short_df, long_df = chat.format_short_and_long_windows(turns_df, long_bytes=100_000)
    plan = short_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(conv_id") == 1
    assert short_df.count() == 500
    partition_counts = (
        long_df.groupBy("conv_id", F.spark_partition_id()).count().collect()
    )
    assert {row.conv_id for row in partition_counts} == {-1}
    assert (
        max(row["count"] for row in partition_counts)
        < sum(row["count"] for row in partition_counts) / 3
    )


def test_format_windows_handles_empty_input_and_uses_no_python_udfs(spark):
    assert sorted_rows(chat.format_windows(turns(spark, []))) == []
    execution = chat.format_windows(
        turns(spark, [(1, 0, "user", "hi")])
    )._jdf.queryExecution()
    assert not any(
        word in execution.analyzed().toString()
        for word in ("Python", "Arrow", "Pandas")
    )


def test_long_conversation_digests_are_partitioned_by_conversation_and_kind(spark):
    # The turns are synthetic test data.
    messages = [(("user", "assistant")[n % 2], f"é{n} " * 1000) for n in range(300)]
    turns_df = turns(spark, [(None, n, *turn) for n, turn in enumerate(messages)])
    full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
    loss_text = "".join(text for _, text in messages[1::2])
    full_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    n_chars = chat.format_windows(turns_df).agg(F.sum(F.length("text"))).first()[0]
    digests_df = compute_conversation_digests(turns_df)
    plan = digests_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(conv_id#\w+, kind#", plan)
    assert len(full_text) > chat.LONG_CONVERSATION_BYTES
    assert sorted_rows(digests_df) == [
        (None, 300, full_digest, len(loss_text), loss_digest, n_chars)
    ]
