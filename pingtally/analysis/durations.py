"""Exact duration statistics per component.

Durations are aggregated into a histogram before sorting, and large histograms are then summed in
blocks, so a component's durations never have to fit into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtally.functions.arithmetic import parse_digits, floor_to
from pingtally.operators.components import unpivot_components
from pingtally.operators.sequences import Sequences, after, before
from pingtally.reports.durations import COMPONENT_BUCKET
from pingtally.sinks.scratch import checkpointed


def compute_exact_percentiles(
    pings: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute nearest-rank duration percentiles by component, version and failure status."""
    group_cols = ["component", "version", "failed"]
    histogram = checkpointed(
        unpivot_components(pings)
        .filter(F.isnotnull("duration"))
        .withColumn("failed", F.col("any_failures").eqNullSafe(True))
        .groupBy(*group_cols, "duration")
        .count()
    )
    rank = F.zeroifnull("shorter") + F.col("count")
    total = rank + F.zeroifnull("longer")
    return (
        Sequences.sampled(histogram, group_cols, ["duration"])
        .annotate(
            histogram, shorter=before("count", F.sum), longer=after("count", F.sum)
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("pings"),
            F.min("duration").alias("shortest"),
            *(
                _percentile("duration", rank, total, p).alias(f"p{p}")
                for p in percentiles
            ),
            F.max("duration").alias("longest"),
        )
    )


def compute_duration_drift_by_version(
    pings: DataFrame, bucket_width: int = COMPONENT_BUCKET
) -> DataFrame:
    """Compare each numeric version's duration histogram with the previous version's.

    ``distance`` is the Kolmogorov-Smirnov statistic: the maximum difference between the two CDFs.
    """
    histogram = (
        checkpointed(
            unpivot_components(pings)
            .filter(F.isnotnull("duration"))
            .groupBy(
                "component",
                "version",
                floor_to("duration", bucket_width).alias("bucket"),
            )
            .count()
        )
        .withColumn("version", parse_digits("version", max_digits=9).cast("int"))
        .filter(F.isnotnull("version"))
    )
    pair_cols = ["component", "version", "previous_version", "pings", "previous_pings"]
    member_version = F.explode(F.array("version", "previous_version"))
    pair_members = _pair_consecutive_versions(histogram).select(
        *pair_cols, member_version.alias("member")
    )

    is_new = (F.col("member") == F.col("version")).cast("int")
    paired_histograms = checkpointed(
        histogram.withColumnRenamed("version", "member")
        .join(pair_members, ["component", "member"])
        .groupBy(*pair_cols, "bucket")
        .agg(
            F.sum(F.col("count") * is_new).alias("new"),
            F.sum(F.col("count") * (1 - is_new)).alias("old"),
        )
    )
    new_rank, new_total, old_rank, old_total = map(
        F.col, ("new_rank", "pings", "old_rank", "previous_pings")
    )
    return (
        Sequences.sampled(paired_histograms, pair_cols, ["bucket"])
        .with_running_totals(paired_histograms, new_rank="new", old_rank="old")
        .groupBy(*pair_cols)
        .agg(
            F.max(F.abs(new_rank / new_total - old_rank / old_total)).alias("distance"),
            _percentile("bucket", new_rank, new_total, 50).alias("median_bucket"),
            _percentile("bucket", old_rank, old_total, 50).alias(
                "previous_median_bucket"
            ),
        )
    )


def _pair_consecutive_versions(histogram: DataFrame) -> DataFrame:
    versions = histogram.groupBy("component", "version").agg(
        F.sum("count").alias("pings")
    )
    # Versions are client-reported, so their cardinality per component is unbounded.
    sequences = Sequences.sampled(versions, ["component"], ["version"])
    lag_exprs = {f"previous_{name}": before(name) for name in ("version", "pings")}
    return sequences.annotate(versions, **lag_exprs).filter(
        F.isnotnull("previous_version")
    )


def _percentile(value_col: str, rank: Column, total: Column, percent: int) -> Column:
    """Return the smallest value whose cumulative count reaches the given percentage of the total."""
    return F.min(F.when(rank * 100 >= total * percent, F.col(value_col)))
