r"""Split conversations into training windows that fit a token budget, using only built-in functions.

A turn is rendered as `### ROLE:`, a newline, its text, `</turn>` and a newline. Delimiters inside
roles and texts are escaped so that content cannot be parsed as a turn: `\` becomes `\b`, `###`
becomes `\h` and `</turn>` becomes `\e`. In a role, a newline also becomes `\n`.

Window boundaries come from prefix sums of the turns' token counts. A short conversation is shuffled
once, then summed and split within a single task. A long one is summed by range and split by the
same rule across many tasks, so no task has to hold the entire conversation.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundamill.errors import UsageError
from fundamill.llm.frames import text_or_empty
from fundamill.operators.keyed import bloom_anti_join, bloom_semi_join
from fundamill.operators.ordered import running_total
from fundamill.operators.skew import with_group_aggregates
from fundamill.sources.folders import materialize

WINDOW_TOKEN_BUDGET = 2048
HISTORY_TOKENS = 512
LONG_CONVERSATION_BYTES = 1 << 20

TURN_START, ROLE_END, TURN_END = "### ", ":\n", "</turn>\n"
_TEXT_ESCAPES = (("\\", r"\b"), ("###", r"\h"), ("</turn>", r"\e"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", r"\n"))
# Memory overhead per turn, excluding its role and text.
_TURN_BYTES = 64


def _escape(text: Column, escapes: tuple = _TEXT_ESCAPES) -> Column:
    for raw, escaped in escapes:
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def _unescape(text: Column, escapes: tuple = _TEXT_ESCAPES) -> Column:
    for raw, escaped in reversed(escapes):
        text = F.replace(text, F.lit(escaped), F.lit(raw))
    return text


def estimate_tokens(text: Column) -> Column:
    """Estimate one token per four bytes, which approximates subword tokenizers on prose."""
    return F.ceil(F.octet_length(text) / 4)


def _format_turns(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Return each turn's `order` key, templated `text`, `tokens` and nullable `target_chars`."""
    role, text = F.col("role"), F.col("text")
    sort_key = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.when(role == "system", 0)
        .when(role == "user", 1)
        .otherwise(2)
        .alias("precedence"),
        role,
        F.xxhash64(text).alias("hash"),
    )
    header = F.concat(F.lit(TURN_START), _escape(role, _ROLE_ESCAPES), F.lit(ROLE_END))
    formatted = turns.withColumn("body", _escape(text)).select(
        "conv_id",
        sort_key.alias("order"),
        F.concat(header, "body", F.lit(TURN_END)).alias("text"),
        F.when(role == "assistant", F.length("body")).alias("target_chars"),
    )
    return formatted.withColumn(
        "tokens", F.greatest(count_tokens(text), F.lit(1)).cast("long")
    )


def _turn_with_offsets(end: Column) -> Column:
    """Build a struct of a formatted turn and its start and end token offsets."""
    start = end - F.col("tokens")
    return F.struct(start.alias("start"), end.alias("end"), "text", "target_chars")


def _compute_turn_offsets(formatted: DataFrame) -> DataFrame:
    """Return each turn with its offsets as `slot`, and the leading system turn, if any, as `system`."""
    conversation_window = Window.partitionBy("conv_id").orderBy("order")
    cumulative_window = conversation_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    system_turn = F.when(
        F.col("order.role") == "system", _turn_with_offsets(F.col("tokens"))
    )
    return formatted.select(
        "conv_id",
        _turn_with_offsets(F.sum("tokens").over(cumulative_window)).alias("slot"),
        F.first(system_turn).over(cumulative_window).alias("system"),
    )


def _compute_turn_offsets_by_range(formatted: DataFrame) -> DataFrame:
    """Compute the same offsets as `_compute_turn_offsets` for conversations of any length."""
    tokens, n_copies = F.col("tokens"), F.col("count")
    distinct_turns = formatted.groupBy(*formatted.columns).count()
    turns = (
        running_total(distinct_turns, ["conv_id"], ["order"], tokens * n_copies)
        .withColumn("copy", F.explode(F.sequence(F.lit(0), n_copies - 1)))
        .select(
            "conv_id",
            "order.role",
            _turn_with_offsets(F.col("running") - F.col("copy") * tokens),
        )
        .toDF("conv_id", "role", "slot")
    )
    system_turn = F.when(
        (F.col("slot.start") == 0) & (F.col("role") == "system"), F.col("slot")
    )
    return with_group_aggregates(
        turns, ["conv_id"], ["slot.start"], system=F.max(system_turn)
    )


def _split_into_windows(
    turns: DataFrame, token_budget: int, history_tokens: int
) -> DataFrame:
    """Collect the turns of each window into `slots`, keyed by `conv_id` and `token_offset`.

    Tokens after the system turn are divided into overlapping cells. The cell size is the budget left
    after the system turn, and the overlap holds the history. Turns that end in the same cell form a
    span. A turn that starts before its cell would overflow it, so it forms a separate span.
    """
    reserved = F.col("reserved")
    offset = F.col("token_offset")
    span_turns = F.col("slots")
    capacity = F.greatest(token_budget - reserved, F.lit(token_budget // 2))
    overlap = F.least(F.lit(history_tokens), F.floor(capacity / 2))
    stride = capacity - overlap

    def get_cell_index(offset_col: str) -> Column:
        return F.greatest(
            F.ceil((F.col(offset_col) - reserved - capacity) / stride), F.lit(0)
        )

    def get_turns_from(start: Column) -> Column:
        return F.filter(span_turns, lambda turn: turn["start"] >= start)

    cell = get_cell_index("slot.end")
    overflows_cell = (cell > 0) & (F.col("slot.start") - reserved < cell * stride)
    system_turn = F.first("system", ignorenulls=True).alias("system")
    spans = (
        turns.withColumn("reserved", F.zeroifnull("system.end"))
        # Keep one copy of the system turn per cell: it propagates from the first span to the second.
        .withColumn(
            "system", F.when(get_cell_index("slot.start") < cell, F.col("system"))
        )
        .groupBy(
            "conv_id", reserved, cell.alias("cell"), overflows_cell.alias("too_long")
        )
        .agg(
            system_turn,
            F.min("slot.start").alias("token_offset"),
            F.max("slot.end").alias("span_end"),
            F.collect_list("slot").alias("slots"),
        )
    )
    end = F.col("span_end")
    current_span = F.struct(offset, end, span_turns)
    next_history = F.struct(
        end.alias("token_offset"), end, get_turns_from(end - overlap).alias("slots")
    )
    system_prefix = F.array_compact(F.array(F.when(offset > 0, F.col("system"))))
    window_turns = get_turns_from(F.least(offset, F.greatest(end - capacity, reserved)))
    return (
        spans.select(
            "conv_id", reserved, "system", F.inline(F.array(current_span, next_history))
        )
        .groupBy("conv_id", reserved, offset)
        .agg(
            system_turn,
            F.max(end).alias("span_end"),
            F.sort_array(F.flatten(F.collect_list(span_turns))).alias("slots"),
        )
        .filter(end > offset)
        .select("conv_id", offset, F.concat(system_prefix, window_turns).alias("slots"))
    )


def _render_windows(windows: DataFrame) -> DataFrame:
    """Concatenate each window's turns into one text, with a loss span for each new assistant turn."""
    turns = F.col("slots")
    offset = F.col("token_offset")

    def accumulate_loss_spans(acc: Column, turn: Column) -> Column:
        n_chars = acc["chars"] + F.length(turn["text"])
        end = n_chars - len(TURN_END)
        loss_span = F.struct(
            (end - turn["target_chars"]).alias("start"), end.alias("end")
        )
        is_target = (turn["start"] >= offset) & turn["target_chars"].isNotNull()
        spans = F.when(is_target, F.array_append(acc["spans"], loss_span))
        return F.struct(
            n_chars.alias("chars"), spans.otherwise(acc["spans"]).alias("spans")
        )

    initial_state = F.struct(F.lit(0), F.array()).cast(
        "STRUCT<chars: LONG, spans: ARRAY<STRUCT<start: LONG, end: LONG>>>"
    )
    n_tokens = F.aggregate(
        turns,
        F.lit(0).cast("long"),
        lambda acc, turn: acc + turn["end"] - turn["start"],
    )
    return windows.select(
        "conv_id",
        offset,
        F.array_join(turns["text"], "").alias("text"),
        n_tokens.alias("n_tokens"),
        F.size(F.filter(turns["start"], lambda start: start < offset)).alias(
            "n_repeated"
        ),
        F.aggregate(turns, initial_state, accumulate_loss_spans)["spans"].alias(
            "loss_spans"
        ),
    )


def format_short_and_long_windows(
    turns: DataFrame,
    token_budget: int = WINDOW_TOKEN_BUDGET,
    history_tokens: int = HISTORY_TOKENS,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    long_bytes: int = LONG_CONVERSATION_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return the `format_windows` output as disjoint DataFrames for short and long conversations.

    The first is partitioned by `conv_id`, so further per-conversation processing needs no shuffle.
    """
    if token_budget < 2 or history_tokens < 0:
        raise UsageError(
            "The budget must be at least 2 tokens, and the history at least 0."
        )
    text_cols = (text_or_empty(name).alias(name) for name in ("role", "text"))
    turns = turns.select("conv_id", "turn", *text_cols)
    total_bytes = F.sum(F.octet_length("role") + F.octet_length("text") + _TURN_BYTES)
    conversation_sizes = turns.groupBy("conv_id").agg(total_bytes.alias("size"))
    long_ids = materialize(
        conversation_sizes.filter(F.col("size") > long_bytes).select("conv_id")
    )
    short_conversations = bloom_anti_join(turns, long_ids).repartition("conv_id")
    offset_dfs = (
        _compute_turn_offsets(_format_turns(short_conversations, count_tokens)),
        _compute_turn_offsets_by_range(
            _format_turns(bloom_semi_join(turns, long_ids), count_tokens)
        ),
    )
    return tuple(
        _render_windows(_split_into_windows(df, token_budget, history_tokens))
        for df in offset_dfs
    )


def format_windows(
    turns: DataFrame,
    token_budget: int = WINDOW_TOKEN_BUDGET,
    history_tokens: int = HISTORY_TOKENS,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    long_bytes: int = LONG_CONVERSATION_BYTES,
) -> DataFrame:
    """Split `turns(conv_id, turn, role, text)` into windows of whole turns, one row per window.

    Every turn is new in exactly one window. Later windows start with the conversation's leading
    system turn and up to `history_tokens` tokens of preceding turns. The output columns are
    `conv_id`, `token_offset` (the start of the new turns, which orders the windows), `text`,
    `n_tokens`, `n_repeated` (the number of context turns before the new ones) and `loss_spans`.
    Loss spans give the `start` and `end`, in code points, of each new assistant text, so a turn
    repeated as context is never a target again.

    Turns are never truncated: a window exceeds `token_budget` only if a single turn plus the system
    turn does, or if the system turn uses more than half of the budget. Conversations larger than
    `long_bytes` are distributed across tasks, which does not affect their windows.

    Null texts and roles are treated as empty. Rows with a null `conv_id` form one conversation, and
    null turn numbers sort last. Turns with the same number are all kept, including duplicate rows,
    and are ordered system first, then user, then by role and text hash. Other columns are ignored.
    Empty input produces an empty result.
    """
    short, long = format_short_and_long_windows(
        turns, token_budget, history_tokens, count_tokens, long_bytes
    )
    return short.union(long)


def parse_turns(text: Column) -> Column:
    """Parse a window's text back into an array of (`role`, `text`) turns."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), ROLE_END, 2)
        role = _unescape(parts[0], _ROLE_ESCAPES)
        body = _unescape(parts[1])
        return F.struct(role.alias("role"), body.alias("text"))

    return F.transform(F.array_remove(F.split(text, TURN_END), ""), parse_turn)


def extract_targets(text: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each loss span in a window."""
    return F.transform(
        loss_spans,
        lambda span: _unescape(
            F.substr(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )
