"""Date and time spines, for results that need a row even for periods with no activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtally.dates import DAY, DateRange, midnight
from pingtally.functions.time import DAY_SECONDS, date_of


def build_time_spine(
    spark: SparkSession, date_range: DateRange, step_seconds: int, output_col: str
) -> DataFrame:
    """Return one timestamp row for each ``step_seconds`` interval in ``date_range``."""
    start, end = (
        int(midnight(day).timestamp())
        for day in (date_range.first, date_range.last + DAY)
    )
    return spark.range(start, end, step_seconds).select(
        F.timestamp_seconds("id").alias(output_col)
    )


def build_date_spine(spark: SparkSession, date_range: DateRange) -> DataFrame:
    """Return one row for each ``date`` in ``date_range``."""
    return build_time_spine(spark, date_range, DAY_SECONDS, "midnight").select(
        date_of("midnight")
    )


def dates_between(start: Column, end: Column | date) -> Column:
    """Return the array of dates from ``start`` to ``end`` inclusive; empty if ``end < start``."""
    end = F.lit(end)
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array())
