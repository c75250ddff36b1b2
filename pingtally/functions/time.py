"""UTC date and time arithmetic on epoch seconds, independent of the session time zone."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pingtally.dates import DAY, DateRange, midnight
from pingtally.functions.arithmetic import any_of, floor_to
from pingtally.functions.caching import built_once

MINUTE_SECONDS = 60
HOUR_SECONDS = 60 * MINUTE_SECONDS
DAY_SECONDS = 24 * HOUR_SECONDS

_ZONE = "spark.sql.session.timeZone"
_ZONE_LOCK = threading.RLock()


@contextmanager
def resolving_in_utc(spark: SparkSession) -> Iterator[None]:
    """Permanently bind casts to UTC in the DataFrames and views defined in this block.

    Unlike ``utc_date``, a cast to date can be unwrapped by the optimizer, so a date filter is
    pushed down to the scan as a timestamp range.
    """
    with _ZONE_LOCK:
        original_zone = spark.conf.get(_ZONE)
        spark.conf.set(_ZONE, "UTC")
        try:
            yield
        finally:
            spark.conf.set(_ZONE, original_zone)


def utc_floor(time: Column | str, seconds: int) -> Column:
    """Truncate ``time`` to the start of its interval of length ``seconds``."""
    return F.timestamp_seconds(floor_to(F.unix_seconds(time), seconds))


def utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / DAY_SECONDS).cast("int")
    )


def add_seconds(time: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to ``time``, unaffected by daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(time) + seconds * 1_000_000)


@built_once
def submission_minute() -> Column:
    return utc_floor("submission_timestamp", MINUTE_SECONDS).alias("minute")


@built_once
def submission_hour() -> Column:
    return utc_floor("submission_timestamp", HOUR_SECONDS).alias("hour")


def submission_date() -> Column:
    return date_of("submission_timestamp")


@built_once
def date_of(time: str) -> Column:
    """Return the UTC date of a timestamp column, aliased as ``date``."""
    return utc_date(time).alias("date")


def time_within(col_name: str, ranges: Sequence[DateRange]) -> Column:
    """Return whether a timestamp column is in any of the ranges. Supports Parquet pushdown."""
    return _within(F.col(col_name), ranges, midnight)


def date_within(col_name: str, ranges: Sequence[DateRange]) -> Column:
    """Return whether a date column is in any of the ranges."""
    return _within(F.col(col_name), ranges, lambda day: day)


def _within(value: Column, ranges: Sequence[DateRange], to_bound) -> Column:
    def in_range(date_range: DateRange) -> Column:
        before_end = value < to_bound(date_range.last + DAY)
        return (
            before_end
            if date_range.first is None
            else (value >= to_bound(date_range.first)) & before_end
        )

    return any_of(map(in_range, ranges))
