"""Parsing and validation of endpoints: IPv4-formatted hosts with an optional port."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundamill.functions.text import is_full_match

# Four dot-separated groups of 1-3 digits, followed by an optional port of 1-5 digits.
ENDPOINT_PATTERN = r"\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?"


def find_endpoints(text: Column) -> Column:
    """Extract all endpoints from left to right, without checking boundaries or numeric ranges."""
    return F.regexp_extract_all(text, F.lit(ENDPOINT_PATTERN), 0)


def is_endpoint(text: Column) -> Column:
    """Check whether the entire string matches the endpoint pattern."""
    return is_full_match(text, ENDPOINT_PATTERN)


def extract_host(endpoint: Column) -> Column:
    """Return the endpoint without its port."""
    return F.substring_index(endpoint, ":", 1)


def is_valid_endpoint(text: Column) -> Column:
    """Check whether the string is an endpoint whose octets and optional port are in range."""
    octets_valid = F.forall(
        F.split(extract_host(text), r"\."), lambda octet: octet.cast("int") <= 255
    )
    port = F.get(F.split(text, ":"), 1).try_cast("int")
    in_range = octets_valid & (port.isNull() | port.between(1, 65535))
    return F.when(is_endpoint(text), in_range).otherwise(False)
