import json
import os

import pyarrow.parquet as pq
import pytest
from fundamill.plans.pages.extraction import fetch_log_retention
from tests.builders import at
from tests.helpers import sorted_rows


def _responses_for_day(day: int, urls: list[str]) -> list[tuple]:
    return [
        (1000 * day + n, url, 200, f"{url}@{day}", at(days=day))
        for n, url in enumerate(urls)
    ]


def test_retention_identifies_days_with_only_superseded_responses(inputs):
    failure = (9000, "b", 500, None, at(days=3))
    inputs.put(
        responses=[
            *_responses_for_day(1, ["a", "b"]) * 2,
            *_responses_for_day(2, ["a", "b"]),
            failure,
        ]
    )
    daily_counts = sorted_rows(inputs.run(fetch_log_retention))
    assert [(day.day, *counts) for day, *counts in daily_counts] == [
        (11, 2, 0, 0),
        (12, 2, 1, 1),
        (13, 1, 1, 0),
    ]
