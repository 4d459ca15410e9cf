import csv
import io
import random

import pytest

from fundamill.operators.csv_records import join_quoted_lines
from tests.helpers import create_dataframe, largest_partition_share, sorted_rows

SCHEMA = "file INT, line_no INT, line STRING"


def _n_lines_of_first_record(text: str) -> int:
    """Count the first record's lines with a character-level scan; return 1 for invalid quoting."""
    state = "between fields"
    for offset, character in enumerate(text):
        if state == "quoted":
            state = "after a quote" if character == '"' else state
        elif character == "\n":
            return text.count("\n", 0, offset + 1)
        elif character == ",":
            state = "between fields"
        elif character == '"' and state != "plain":
            state = "quoted"
        elif state == "after a quote" and not text.startswith("\r\n", offset):
            return 1
        else:
            state = "plain"
    return 1


def _parse_records_sequentially(file_id: int, lines: list[str]) -> list[tuple]:
    records, start = [], 0
    while start < len(lines):
        n_lines = _n_lines_of_first_record("\n".join([*lines[start:], ""]))
        records.append((file_id, start + 1, "\n".join(lines[start : start + n_lines])))
        start += n_lines
    return records


def _rows(files: list[list[str]]) -> list[tuple]:
    return [
        (n, *numbered_line)
        for n, lines in enumerate(files)
        for numbered_line in enumerate(lines, 1)
    ]


@pytest.mark.parametrize("block_lines", [1, 4, 1000])
def test_records_match_sequential_parser_for_any_block_size(spark, block_lines):
    rng = random.Random(3)

    def generate_line() -> str:
        fragments = rng.choices(['"', '""', ",", "a", ',"', '",'], k=rng.randrange(4))
        return "".join(fragments) + rng.choice(["", "", "\r"])

    files = [[generate_line() for _ in range(rng.randrange(30))] for _ in range(300)]
    files += [['"'] * 21, ['a,"b', *["plain"] * 20], ['a,"b', *[""] * 20, 'c"']]
    expected = [
        record
        for file_id, lines in enumerate(files)
        for record in _parse_records_sequentially(file_id, lines)
    ]
    assert sum("\n" in record for *_, record in expected) > 300
    assert (
        sorted_rows(
            join_quoted_lines(
                create_dataframe(spark, _rows(files), SCHEMA), block_lines
            )
        )
        == expected
    )


def test_large_file_round_trips_and_is_spread_across_partitions(spark, many_partitions):
    records = [[f"S{n}", 'a "b",\n' * (n % 4), ""] for n in range(4000)]
    csv.writer(buffer := io.StringIO(), lineterminator="\n").writerows(records)
    lines_df = create_dataframe(spark, _rows([buffer.getvalue().splitlines()]), SCHEMA)
    joined_df = join_quoted_lines(lines_df, block_lines=50)
    assert [next(csv.reader([line])) for *_, line in sorted_rows(joined_df)] == records
    assert largest_partition_share(joined_df) < 0.3
