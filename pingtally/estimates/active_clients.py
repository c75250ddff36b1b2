"""Approximate distinct client counts, using sketches with a standard error of 0.8%.

Hourly counts use theta sketches, whose estimate depends only on the set of ids, so reruns,
duplicate rows and repartitioning do not change the result. The stored daily sketches use
HyperLogLog and take at most 16 KiB each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtally.dates import DAY, DateRange, merge_into_ranges
from pingtally.functions.time import submission_date, submission_hour
from pingtally.operators.activity import ACTIVE_WINDOWS, EITHER, LEGACY, MIGRATED
from pingtally.operators.series import dates_between, build_date_spine
from pingtally.sinks.tables import DatedTable
from pingtally.sources.pings import PingSource

SKETCH_SIZE_LOG2 = 14
SIDES = [MIGRATED, LEGACY, EITHER]


def estimate_hourly_clients(activity: DataFrame) -> DataFrame:
    """Estimate distinct clients per hour for each app, along with the sum of both estimates."""
    migrated, legacy = (F.theta_sketch_estimate(side) for side in (MIGRATED, LEGACY))
    return _aggregate_sketches(activity, submission_hour(), F.theta_sketch_agg).select(
        "hour",
        migrated.alias("migrated_client_count"),
        legacy.alias("unmigrated_client_count"),
        (migrated + legacy).alias("client_count"),
    )


def build_daily_sketches(activity: DataFrame) -> DataFrame:
    """Build one client ``sketch`` per ``date`` and ``side``: 'migrated', 'legacy' or 'either'."""
    return (
        _aggregate_sketches(activity, submission_date(), F.hll_sketch_agg)
        .withColumn(EITHER, F.hll_union(MIGRATED, LEGACY))
        .unpivot("date", SIDES, "side", "sketch")
    )


def backfill_daily_sketches(
    source: PingSource, path: str, date_range: DateRange
) -> DatedTable:
    """Backfill missing sketches in ``date_range`` into the table at ``path`` and return it."""
    table = DatedTable(source.spark, path, "date date, side string, sketch binary")
    if missing := sorted(set(date_range.dates()) - set(table.loads())):
        table.replace_dates(
            build_daily_sketches(source.activity(merge_into_ranges(missing))), missing
        )
        table.mark(dict.fromkeys(missing, "summary"))
    return table


def estimate_rolling_clients(
    sketches: DataFrame, date_range: DateRange, windows: Sequence[int] = ACTIVE_WINDOWS
) -> DataFrame:
    """Estimate distinct clients per date and side over each rolling window, from daily sketches."""
    lookback_days = max(windows) - 1
    window_end_dates = dates_between(
        F.greatest("summarized", F.lit(date_range.first)),
        F.least(F.date_add("summarized", lookback_days), F.lit(date_range.last)),
    )
    exploded_sketches = (
        sketches.filter(
            F.col("date").between(
                date_range.first - lookback_days * DAY, date_range.last
            )
        )
        .withColumnRenamed("date", "summarized")
        .withColumn("date", F.explode(window_end_dates))
    )

    def estimate_clients(window: int) -> Column:
        sketch = F.when(F.datediff("date", "summarized") < window, F.col("sketch"))
        return F.hll_sketch_estimate(F.hll_union_agg(sketch, True)).alias(
            f"clients_{window}d"
        )

    return (
        build_date_spine(sketches.sparkSession, date_range)
        .withColumn("side", F.explode(F.lit(SIDES)))
        .unionByName(exploded_sketches, allowMissingColumns=True)
        .groupBy("date", "side")
        .agg(*map(estimate_clients, windows))
    )


def _aggregate_sketches(
    activity: DataFrame, period: Column, sketch_agg: Callable[..., Column]
) -> DataFrame:
    """Aggregate client ids per period into one sketch column for each app."""

    def build_sketch(app_filter: Column) -> Column:
        # Hash first: sketches ignore empty strings, but an empty id still counts as a client.
        return sketch_agg(F.when(app_filter, F.xxhash64("client_id")), SKETCH_SIZE_LOG2)

    migrated = F.col("migrated")
    return activity.groupBy(period).agg(
        build_sketch(migrated).alias(MIGRATED), build_sketch(~migrated).alias(LEGACY)
    )
