from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fundamill.functions import addresses, clock, urls
from fundamill.functions.isin import isin_validation_status, normalize_isin
from fundamill.functions.text import name_form, strip
from tests.builders import SITE, consolidated, search, standalone
from tests.helpers import evaluate


@pytest.fixture
def check(spark):
    def assert_cases(function, cases: dict, input_type: str = "STRING"):
        assert (
            dict(zip(cases, evaluate(spark, function, list(cases), input_type)))
            == cases
        )

    return assert_cases


def test_strip_removes_only_unicode_whitespace(check):
    check(
        strip,
        {"\t\xa0a b\N{EM SPACE}\r\n": "a b", "\x1fa": "\x1fa", " ": "", None: None},
    )


def test_name_form_normalizes_company_names(check):
    check(
        name_form,
        {
            "B & C-Pumps, LTD.": "b c pumps",
            "Société 3M Limited": "société 3m",
            "Unlimited_Ltd": "unlimited",
            "Ltd.": None,
            None: None,
        },
    )


def test_search_terms_are_truncated_at_rights_marker(check):
    check(
        urls.search_term,
        {
            "ACME-RE": "ACME",
            "ACME": "ACME",
            "Agro-Realty\n-re": "Agro",
            "-rE1": "",
            None: None,
        },
    )


def test_search_terms_are_form_encoded(check):
    check(
        urls.search_url,
        {"B&C": search("B%26C"), "a b.-_*~é": search("a+b.-_*%7E%C3%A9"), None: None},
    )


def test_page_address_extracts_symbol_and_variant(check):
    check(
        urls.page_address,
        {
            consolidated("B&C"): ("B&C", "consolidated"),
            standalone("A/B"): ("A/B", "standalone"),
            standalone("consolidated"): ("consolidated", "standalone"),
            f"{SITE}/company/ACME": None,
            f"{SITE}/company/": None,
            search("/"): None,
        },
    )


def test_search_result_requires_string_url_in_first_element(check):
    check(
        lambda body: urls.parse_first_search_result(body)["url"],
        {
            ' [{"url": "/company/A\\u0026B/"}, {"url": "/company/Z/"}, 3]\n': standalone(
                "A&B"
            ),
            '[{"name": "all"}, {"url": "/company/Z/"}]': None,
            '[{"url": 7}]': None,
            '[{"url": null}]': None,
            '{"url": "/company/A/"}': None,
            '[{"url": "/company/A/"}, {"u': None,
            '[{"url": "/company/A/"}] and more': None,
            "[{'url': '/company/A/'}]": None,
            '[{"url":"/a/"}]} junk': None,
            '[{"url":"/a/"}],"x":1': None,
            '[{"url":"/a/"}]] junk': None,
            '[{"url":"/a/"}],"x"': None,
            '[{"url":"/a/"},NaN]': None,
            r'["{\"url\":\"/a/\"}"]': None,
            '[{"url":"/a/"},{"id":1,"id":2}]': f"{SITE}/a/",
            '[{"id":1,"id":2,"url":"/a/","name":7}]': f"{SITE}/a/",
            "": None,
            None: None,
        },
    )


def test_found_nothing_matches_only_empty_json_array(check):
    check(
        urls.found_nothing,
        {"[]": True, " [ ]\n": True, "{}": False, "[[]]": False, "": False},
    )


def test_isin_validation_status(check):
    # Synthetic ISINs using the unassigned country prefix XX.
    check(
        lambda isin: isin_validation_status(normalize_isin(isin)),
        {
            "XXE370007141": "valid",
            " xxe370007141\xa0": "valid",
            "XXE370007142": "bad_check",
            "XXE730007141": "bad_check",
            "XXE37000714A": "bad_format",
            "-": "bad_format",
            " ": "missing",
            None: "missing",
        },
    )


def test_find_endpoints_ignores_word_boundaries(check):
    check(
        addresses.find_endpoints,
        {
            "a 192.0.2.1:80 b 192.0.2.1:80": ["192.0.2.1:80", "192.0.2.1:80"],
            "1240.5.6.7": ["240.5.6.7"],
            '{"ip":"192.0.2.7","port":"81"}': ["192.0.2.7"],
            "192.0.2.1:123456": ["192.0.2.1:12345"],
            "192.0.2.\N{ARABIC-INDIC DIGIT ONE}": [],
        },
    )


def test_endpoint_format_and_range_validation(check):
    check(
        lambda text: F.struct(
            addresses.is_endpoint(text), addresses.is_valid_endpoint(text)
        ),
        {
            "192.0.2.1": (True, True),
            "192.0.2.255:65535": (True, True),
            "192.0.2.1:0": (True, False),
            "192.0.2.256": (True, False),
            "999.1.1.1:99999": (True, False),
            **dict.fromkeys(
                ["192.0.2", "x192.0.2.1", "192.0.2.1:123456", "192.0.2.1\n", "a:b"],
                (False, False),
            ),
        },
    )


def test_hourly_buckets_ignore_session_timezone_dst_gap(check):
    check(
        lambda timestamp: clock.time_bucket_start(timestamp, timedelta(hours=1)),
        {
            datetime(2024, 3, 10, 2, 30): datetime(2024, 3, 10, 2),
            datetime(2024, 6, 1, 23, 59, 59, 999999): datetime(2024, 6, 1, 23),
            datetime(1969, 12, 31, 23, 59, 59, 500000): datetime(1969, 12, 31, 23),
        },
        "TIMESTAMP_NTZ",
    )


def test_weeks_start_on_monday(check):
    check(
        clock.week_start,
        {
            datetime(2024, 6, 16, 23): date(2024, 6, 10),
            datetime(2024, 6, 17): date(2024, 6, 17),
        },
        "TIMESTAMP_NTZ",
    )
