"""Reassemble CSV records with multiline quoted fields without scanning files sequentially.

Spark's built-in `multiLine` reader assigns a whole file to one task, and an unmatched quote
consumes the rest of the file. Here each line is mapped to a transition of the "inside a quoted
field" state: set, clear, toggle or no-op. Transitions compose, so each block of lines is aggregated
independently, and one summary row per block is enough to derive every block's initial state.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundamill.functions import csv_lines
from fundamill.sources.folders import materialize

BLOCK_LINES = 20_000


def _quote_state_transitions(line: Column) -> dict[str, Column]:
    """Return a line's quote state transition as `sets` (0, 1 or null) and `flips` (0 or 1).

    `closes` is true if a field open before the line closes validly on it and the record ends too.
    It is false if anything other than a comma follows the field, and null if a field is still open.
    """
    bare = csv_lines.bare_line(line)
    continuation = F.concat(F.lit('"'), bare)
    opens = csv_lines.ends_in_quotes(bare)
    closes = csv_lines.is_well_quoted(continuation)
    stays_open = ~line.contains('"') | csv_lines.ends_in_quotes(continuation)
    # If the open field is malformed, parse the line as the start of a new record.
    ends_open_if_open = stays_open | (opens & ~closes)
    return {
        "sets": F.when(opens == ends_open_if_open, opens).cast("int"),
        "flips": (opens & closes).cast("int"),
        "closes": F.when(~stays_open, closes),
    }


def _last(
    value: Column | str, window: WindowSpec, frame_end: int = Window.currentRow
) -> Column:
    frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
    return F.last(value, ignorenulls=True).over(frame)


def _with_cumulative_transitions(
    transitions: DataFrame, window: WindowSpec
) -> DataFrame:
    """Add the composition of all preceding transitions: `earlier_sets`, then `earlier_flips`.

    `anchor` stores a set state plus the running flip count, so flips up to that row cancel out.
    """
    n_flips = F.sum("flips").over(window.rowsBetween(Window.unboundedPreceding, 0))
    cumulative = transitions.withColumns(
        {"anchor": F.col("sets") + n_flips, "earlier_flips": n_flips - F.col("flips")}
    )
    return cumulative.withColumn("earlier_sets", _last("anchor", window, -1))


def _quote_state_before(initial_state: Column) -> Column:
    return (F.coalesce("earlier_sets", initial_state) + F.col("earlier_flips")) % 2


def _concat_lines(fragments: DataFrame, *keys: str, **extra_aggs: Column) -> DataFrame:
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    return fragments.groupBy(*keys).agg(
        F.min("line_no").alias("line_no"),
        F.array_join(sorted_lines["line"], "\n").alias("line"),
        *[expr.alias(name) for name, expr in extra_aggs.items()],
    )


def join_quoted_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Concatenate each record's `line` values with newlines, keeping its first `line_no`.

    All other columns identify the file and must not be null. A field that starts with a double
    quote ends at the next unescaped (undoubled) one. If there is none, or it is not followed by a
    comma or end of line, the record's first line is emitted alone and the next starts a new record.
    """
    file_keys = [name for name in lines.columns if name not in ("line_no", "line")]
    block_window = Window.partitionBy(*file_keys, "block")
    file_window = Window.partitionBy(*file_keys)
    transitions = lines.fillna("", ["line"]).withColumns(
        {
            "block": F.floor(F.col("line_no") / block_lines),
            **_quote_state_transitions(F.col("line")),
        }
    )
    transitions = _with_cumulative_transitions(
        transitions, block_window.orderBy("line_no")
    )

    def line_no_if_not_null(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.col("line_no"))

    blocks = transitions.groupBy(*file_keys, "block").agg(
        (F.max_by("anchor", line_no_if_not_null("anchor")) + F.sum("flips")).alias(
            "sets"
        ),
        F.sum("flips").alias("flips"),
        F.min_by("closes", line_no_if_not_null("closes")).alias("closes"),
    )
    block_states = _with_cumulative_transitions(
        blocks, file_window.orderBy("block")
    ).select(
        *file_keys,
        "block",
        _quote_state_before(F.lit(0)).alias("first_state"),
        _last("closes", file_window.orderBy(F.desc("block")), -1).alias("closes_later"),
    )

    reverse_window = block_window.orderBy(F.desc("line_no"))
    has_valid_close = F.coalesce(
        _last("closes", reverse_window), "closes_later", F.lit(False)
    )
    starts_record = (_quote_state_before(F.col("first_state")) == 0) | ~has_valid_close
    tagged_lines = (
        transitions.join(block_states, [*file_keys, "block"])
        .withColumn("start", F.when(starts_record, F.col("line_no")))
        .withColumn("is_last", F.row_number().over(reverse_window) == 1)
        .withColumn("start", _last("start", block_window.orderBy("line_no")))
    )
    # Only a block's first and last fragments can belong to a record that spans blocks.
    at_boundary = F.bool_or(F.col("is_last") | F.col("start").isNull())
    fragments = materialize(
        _concat_lines(tagged_lines, *file_keys, "block", "start", at_border=at_boundary)
    )
    boundary_fragments = fragments.filter("at_border").withColumn(
        "start", _last("start", file_window.orderBy("line_no"))
    )
    record_dfs = [
        fragments.filter("NOT at_border"),
        _concat_lines(boundary_fragments, *file_keys, "start"),
    ]
    return DataFrame.union(*(df.select(*lines.columns) for df in record_dfs))
