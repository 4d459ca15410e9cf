import math

from pyspark.sql import functions as F

from fundamill.functions import statements
from tests.helpers import evaluate


def test_parses_period_headers(spark):
    headers = [
        "label",
        "TTM",
        "Mar 2024",
        "\xa02023 ",
        "Mar 24",
        "ttm",
        "Dec 2022 9m",
        "",
        None,
    ]
    headers += ["Mar\xa02021", "1234567890"]
    mixed, ttm_only, empty = evaluate(
        spark, statements.periods, [headers, ["", " TTM"], []], "ARRAY<STRING>"
    )
    assert [tuple(period) for period in mixed] == [
        ("ttm", 2025),
        ("year", 2024),
        ("year", 2023),
        ("year", 24),
        *[("unknown", None)] * 2,
        *[("blank", None)] * 2,
        *[("unknown", None)] * 2,
    ]
    assert ttm_only == [("ttm", None)]
    assert empty == []


def test_normalizes_metric_names(spark):
    cases = {
        "OPM %": "opm",
        "\tRevenue\xa0+": "sales",
        "revenue": "revenue",
        "Financing Profit": "operating_profit",
        "Financing Margin %": "opm",
        "No. of Shareholders": "no_of_shareholders",
        "Stores,  Spares": "stores__spares",
        "Minority\xa0Écart": "minority\xa0écart",
        " + ": "",
        None: "",
    }
    assert evaluate(spark, statements.metric_name, list(cases)) == list(cases.values())


def test_parses_amounts_and_flags_invalid_values(spark):
    valid = {
        "1,23,456": 123456,
        "-2.5 %": -2.5,
        "+7": 7,
        "12.": 12,
        ".5": 0.5,
        "4E-1": 0.4,
    }
    blank = ["", " % ", None]
    invalid = [
        "-",
        ".",
        "nan",
        "inf",
        "1d",
        "1_000",
        "1 0",
        "(5)",
        "0x1",
        "1e999",
        "\N{MINUS SIGN}4",
    ]

    def parse_amounts(texts) -> list:
        return evaluate(
            spark, lambda text: statements.amounts(F.array(text))[0], list(texts)
        )

    assert parse_amounts(valid) == list(valid.values())
    assert parse_amounts(blank) == [None] * len(blank)
    assert not any(map(math.isfinite, parse_amounts(invalid)))
    flags = evaluate(spark, statements.is_bad, [math.nan, -math.inf, 1e308], "DOUBLE")
    assert flags == [True, True, False]
