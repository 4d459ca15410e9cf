"""TIMESTAMP_NTZ arithmetic, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def _origin() -> Column:
    return F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")


def time_bucket_index(moment: Column, interval: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing `moment`."""
    return F.floor((moment - _origin()).cast("bigint") / interval.total_seconds())


def time_bucket_start(moment: Column, interval: timedelta) -> Column:
    """Return the start of the time bucket containing `moment`."""
    return _origin() + F.lit(interval) * time_bucket_index(moment, interval)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def week_start(moment: Column) -> Column:
    """Return the Monday on or before `moment`."""
    day = moment.cast("date")
    return F.date_sub(day, F.weekday(day))
