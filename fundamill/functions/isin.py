"""International Securities Identification Number (ISO 6166) normalization and validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundamill.functions.text import is_full_match, null_if_empty, strip


def normalize_isin(raw_isin: Column) -> Column:
    """Trim and uppercase an ISIN, returning null if it is blank."""
    return null_if_empty(F.upper(strip(raw_isin)))


def _passes_luhn(isin: Column) -> Column:
    digits = F.array_join(
        F.transform(F.split(isin, ""), lambda char: F.conv(char, 36, 10)), ""
    )
    weighted = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, index: digit.cast("int") * (1 + index % 2),
    )
    checksum = F.aggregate(
        weighted, F.lit(0), lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x)
    )
    return checksum % 10 == 0


def isin_validation_status(isin: Column) -> Column:
    """Classify a `normalize_isin` result as `missing`, `bad_format`, `bad_check` or `valid`."""
    return (
        F.when(isin.isNull(), "missing")
        .when(~is_full_match(isin, "[A-Z]{2}[A-Z0-9]{9}[0-9]"), "bad_format")
        .when(_passes_luhn(isin), "valid")
        .otherwise("bad_check")
    )
