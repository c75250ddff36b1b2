"""Migration outcome metrics, with each client counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtally.dates import DateRange, midnight
from pingtally.functions.arithmetic import ratio
from pingtally.functions.component_sets import outcome_counts
from pingtally.functions.time import (
    HOUR_SECONDS,
    MINUTE_SECONDS,
    add_seconds,
    submission_date,
    time_within,
)
from pingtally.operators.clients import (
    aggregate_client_outcomes,
    filter_identified_clients,
)
from pingtally.operators.sequences import Sequences
from pingtally.operators.series import build_time_spine
from pingtally.reports.attempts import attempts_by_minute
from pingtally.sinks.scratch import checkpointed

# Aggregation levels of the date and build cube, indexed by grouping id.
_ROLLUP_LEVELS = ["date_build", "date", "build", "total"]


def rollup_by_date_and_build(pings: DataFrame) -> DataFrame:
    """Count outcomes by date and build of each client's first ping, with subtotals and a total."""
    level = F.get(F.lit(_ROLLUP_LEVELS), F.grouping_id().cast("int"))
    counts = (
        aggregate_client_outcomes(pings, submission_date(), "client_info.app_build")
        .cube("date", "app_build")
        .agg(level.alias("level"), *outcome_counts("failed"))
        .withColumn("success_rate", ratio("successes", "attempts"))
    )
    return counts.select("level", *counts.drop("level").columns)


def dense_minute_series(pings: DataFrame, date_range: DateRange) -> DataFrame:
    """Count first attempts for every minute, with a running total and rolling hourly success rate.

    Each minute's counts are added as a delta at that minute and subtracted an hour later, so the
    rolling sums can also be computed as running totals. They are summed in one-day blocks.
    """

    def build_delta(
        timestamp: Column, count_weight: int, rolling_weight: int
    ) -> Column:
        return F.struct(
            timestamp.alias("minute"),
            *(
                (F.col(name) * count_weight).alias(name)
                for name in ("attempts", "successes")
            ),
            *(
                (F.col(name) * rolling_weight).alias(f"moving_{name}")
                for name in ("attempts", "successes")
            ),
        )

    entry_delta = build_delta(F.col("minute"), count_weight=1, rolling_weight=1)
    exit_delta = build_delta(
        add_seconds("minute", HOUR_SECONDS), count_weight=0, rolling_weight=-1
    )
    deltas = attempts_by_minute(pings).select(
        F.inline(F.array(entry_delta, exit_delta))
    )
    count_cols = deltas.columns[1:]
    minute_counts = (
        build_time_spine(pings.sparkSession, date_range, MINUTE_SECONDS, "minute")
        .unionByName(
            deltas.filter(time_within("minute", [date_range])), allowMissingColumns=True
        )
        .groupBy("minute")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols))
    )
    day_boundaries = [midnight(day).timestamp() for day in date_range.dates()]
    sequences = Sequences(
        key=[], order=["minute"], heavy=F.lit(True), cuts=day_boundaries
    )
    return sequences.with_running_totals(
        minute_counts, **{f"all_{name}": name for name in count_cols}
    ).select(
        "minute",
        "attempts",
        "successes",
        F.col("all_attempts").alias("cumulative_attempts"),
        ratio("all_moving_successes", "all_moving_attempts").alias("success_rate_60m"),
    )


def failure_rate_by_segment(pings: DataFrame) -> DataFrame:
    """Compute the share of clients with any failure, and its lift, by OS version and device."""
    segment_cols = ("client_info.os_version", "client_info.device_model")
    segments = checkpointed(
        aggregate_client_outcomes(filter_identified_clients(pings), *segment_cols)
        .groupBy("os_version", "device_model")
        .agg(
            F.count("*").alias("clients"),
            F.count_if(F.col("failed") != 0).alias("troubled"),
        )
    )
    overall_rate = segments.agg(ratio(F.sum("troubled"), F.sum("clients"))).scalar()
    segment_rate = ratio("troubled", "clients")
    return segments.withColumns(
        {"trouble_rate": segment_rate, "lift": ratio(segment_rate, overall_rate)}
    )
