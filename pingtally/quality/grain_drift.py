"""Measure how the attempts report differs between daily and full-range aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtally.reports.attempts import get_client_first_attempts
from pingtally.reports.grain import Grain


def compute_grain_drift(pings: DataFrame) -> DataFrame:
    """Count attempts and successes per date at both grains, plus the overcount from daily loads.

    The range figures are rolled up from the daily ones, so the pings are scanned once.
    """
    daily_attempts = get_client_first_attempts(pings, Grain.DAY).select(
        "client_id", "date", "failed"
    )
    range_attempts = daily_attempts.groupBy("client_id").agg(
        F.min("date").alias("date"), F.bit_or("failed").alias("failed")
    )
    is_daily = F.col("by_day")
    succeeded = F.col("failed") == 0
    return (
        daily_attempts.withColumn("by_day", F.lit(True))
        .unionByName(range_attempts.withColumn("by_day", F.lit(False)))
        .groupBy("date")
        .agg(
            F.count_if(is_daily).alias("daily_attempts"),
            F.count_if(is_daily & succeeded).alias("daily_successes"),
            F.count_if(~is_daily).alias("range_attempts"),
            F.count_if(~is_daily & succeeded).alias("range_successes"),
        )
        .withColumn("overcount", F.col("daily_attempts") - F.col("range_attempts"))
    )
