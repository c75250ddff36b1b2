"""Measure how much a few high-volume clients bias the reports that count pings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtally.estimates.distributions import find_heavy_hitters
from pingtally.functions.arithmetic import ratio
from pingtally.functions.time import submission_date
from pingtally.operators.components import count_attempts


def compute_failure_rate_distortion(
    pings: DataFrame, share_denominator: int = 400
) -> DataFrame:
    """Compute each component's daily failure rate with and without heavy hitters.

    A heavy hitter is a client that sent at least ``1 / share_denominator`` of the pings with a
    client id. There are at most ``share_denominator`` such clients, so they are safe to broadcast.
    """
    heavy_hitter_ids = find_heavy_hitters(pings, share_denominator).select("client_id")
    join_condition = F.col("client_info.client_id") == F.col("client_id")
    flagged_pings = pings.join(F.broadcast(heavy_hitter_ids), join_condition, "left")

    group_key = F.struct(submission_date(), F.isnotnull("client_id").alias("heavy"))
    attempts = F.sum("attempts")
    failures = F.sum("failures")
    heavy_attempts, heavy_failures = (
        F.sum(F.when(F.col("of.heavy"), F.col(column)).otherwise(0))
        for column in ("attempts", "failures")
    )
    return (
        count_attempts(flagged_pings, group_key.alias("of"))
        .groupBy("of.date", "component")
        .agg(
            attempts.alias("attempts"),
            heavy_attempts.alias("heavy_attempts"),
            ratio(failures, attempts).alias("failure_rate"),
            ratio(failures - heavy_failures, attempts - heavy_attempts).alias(
                "rate_without_heavy"
            ),
        )
    )
