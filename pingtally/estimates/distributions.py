"""Sketch-based duration percentiles and sample-based heavy hitter detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtally.functions.time import submission_date
from pingtally.operators.clients import filter_identified_clients
from pingtally.operators.components import unpivot_components

# A KLL sketch of this size takes about 50 KB. Its rank error is within 0.15% with 99% confidence.
QUANTILE_SKETCH_SIZE = 2048

# Cap the number of heavy hitters so that the candidate list stays small enough to broadcast.
MAX_HEAVY_HITTERS = 100_000

# Expected number of sampled rows for a client exactly at the heavy hitter threshold.
_SAMPLES_PER_HEAVY_HITTER = 200


def estimate_daily_percentiles(
    pings: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate duration percentiles per date and component. Each estimate is an observed value."""
    estimates = (
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(percentile / 100)).alias(
            f"p{percentile}"
        )
        for percentile in percentiles
    )
    return (
        unpivot_components(pings, submission_date())
        .filter(F.isnotnull("duration"))
        .groupBy("date", "component")
        .agg(
            F.count("*").alias("pings"),
            F.kll_sketch_agg_bigint("duration", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select("date", "component", "pings", *estimates)
    )


def find_heavy_hitters(pings: DataFrame, one_in: int = 500) -> DataFrame:
    """Find clients that sent at least ``1 / one_in`` of the pings that have a client id.

    Only candidates drawn from a fixed-size sample are counted, which avoids a full-table shuffle.
    The counts are exact; the probability of missing a client is below 1e-20.
    """
    if not 0 < one_in <= MAX_HEAVY_HITTERS:
        raise ValueError(f"one_in must lie between 1 and {MAX_HEAVY_HITTERS}")
    client_ids = filter_identified_clients(pings).select("client_info.client_id")
    total = client_ids.count()
    sample = client_ids.sample(
        min(1.0, _SAMPLES_PER_HEAVY_HITTER * one_in / max(total, 1)), seed=0
    )
    # A heavy hitter is missed only if it has less than a third of its expected share of the sample.
    candidates = (
        sample.groupBy("client_id").count().orderBy(F.desc("count")).limit(3 * one_in)
    )
    return (
        client_ids.join(F.broadcast(candidates), "client_id", "left_semi")
        .groupBy("client_id")
        .agg(
            F.count("*").alias("pings"),
            F.lit(total).cast("bigint").alias("total_pings"),
        )
        .filter(F.col("pings") * one_in >= total)
    )
