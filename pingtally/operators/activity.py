"""Derive client activity from all ping types: which client was active, when, and on which app."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtally.functions.time import submission_hour

MIGRATED = "migrated"
LEGACY = "legacy"
EITHER = "either"

# Window lengths, in days, for active client counts.
ACTIVE_WINDOWS = (1, 7, 28)


def build_client_activity(
    migration: DataFrame, baseline: DataFrame, legacy: DataFrame
) -> DataFrame:
    """One row per ping: ``client_id``, ``submission_timestamp``, ``kind`` and ``migrated``.

    ``kind`` is 'migration', 'baseline' or 'legacy'; the first two come from the new app.
    """

    def select_activity(pings: DataFrame, client_id_col: str, kind: str) -> DataFrame:
        return pings.select(
            client_id_col,
            "submission_timestamp",
            F.lit(kind).alias("kind"),
            F.lit(kind != LEGACY).alias("migrated"),
        )

    return (
        select_activity(migration, "client_info.client_id", "migration")
        .unionByName(select_activity(baseline, "client_info.client_id", "baseline"))
        .unionByName(select_activity(legacy, "client_id", LEGACY))
    )


def app_side() -> Column:
    """Return the ``side`` column: 'migrated' for the new app, 'legacy' for the old one."""
    return F.when(F.col("migrated"), MIGRATED).otherwise(LEGACY).alias("side")


def aggregate_client_hours(activity: DataFrame) -> DataFrame:
    """Return one row per ``hour`` and ``client_id``, flagged ``migrated``, ``legacy`` or both."""
    is_legacy = (~F.col("migrated")).alias("legacy")
    return merge_client_hours(
        activity.select(submission_hour(), "client_id", "migrated", is_legacy)
    )


def merge_client_hours(partial_aggregates: DataFrame) -> DataFrame:
    """Merge partial ``aggregate_client_hours`` results into the aggregate over all their pings."""
    return partial_aggregates.groupBy("hour", "client_id").agg(
        F.bool_or("migrated").alias("migrated"), F.bool_or("legacy").alias("legacy")
    )
