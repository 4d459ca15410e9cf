import random
from collections import defaultdict

import pytest

from fundamill.errors import UsageError
from fundamill.llm import findings
from fundamill.llm.line_dedup import remove_repeated_lines
from tests.helpers import sorted_rows
from tests.llm.corpus import documents, sort_rows, generate_text


def brute_force_line_dedup(rows, min_documents, keep_first):
    occurrences_by_key = defaultdict(list)
    for doc_id, text in rows:
        for line_no, line in enumerate((text or "").split("\n")):
            if key := line.encode().strip().lower():
                occurrences_by_key[key].append((doc_id, line_no))
    removed = {
        occurrence
        for occurrences in occurrences_by_key.values()
        if len({doc_id for doc_id, _ in occurrences}) >= min_documents
        for occurrence in sorted(occurrences)[keep_first:]
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in removed
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_keeps_first_occurrence(spark):
    rows = [
        (2, "own\n MENU\r\n\nÉté"),
        (1, "top\nMenu\n\nmenu\nété"),
        (None, "menu"),
        (3, "echo\necho"),
        (4, "again"),
        (4, "again"),
        (5, None),
        (6, ""),
    ]
    assert sorted_rows(remove_repeated_lines(documents(spark, rows))) == [
        (None, "", 1, 1),
        (1, "top\nMenu\n\nété", 5, 1),
        (2, "own\n\nÉté", 4, 1),
        (3, "echo\necho", 2, 0),
        (4, "again", 1, 0),
        (4, "again", 1, 0),
        (5, "", 1, 0),
        (6, "", 1, 0),
    ]


@pytest.mark.parametrize(
    ("min_documents", "keep_first", "size"), [(2, True, 2), (10, False, 1e6)]
)
def test_matches_brute_force_across_filter_sizes_and_join_strategies(
    spark, monkeypatch, min_documents, keep_first, size
):
    monkeypatch.setattr(findings, "MAX_BROADCAST_BYTES", size)
    rng = random.Random(5)
    pool = ["", " ", *(generate_text(seed, 3) for seed in range(60))]
    rows = [
        (n, "\n".join([*rng.choices(pool, k=10), generate_text(100 + n, 4)]))
        for n in range(60)
    ]
    rows += [(n, "nine\nten" if n < 109 else "TEN ") for n in range(100, 110)]
    rows.append((200, "\n".join(f"{pool[n % 62]}\nline {n}" for n in range(30_000))))
    deduped_df = remove_repeated_lines(
        documents(spark, rows), min_documents, keep_first, 1, int(size)
    )
    assert sorted_rows(deduped_df) == sort_rows(
        brute_force_line_dedup(rows, min_documents, keep_first)
    )


def test_min_chars_counts_characters_not_bytes(spark):
    docs_df = documents(spark, [(1, "éé\nabc"), (2, "éé\nabc")])
    assert sorted_rows(remove_repeated_lines(docs_df, min_chars=3), "text") == [
        ("éé",),
        ("éé\nabc",),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_rejects_min_documents_below_two(spark):
    with pytest.raises(UsageError):
        remove_repeated_lines(documents(spark, []), min_documents=1)
