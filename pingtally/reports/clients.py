"""Hourly client counts for each app."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtally.functions.time import date_of
from pingtally.operators.activity import aggregate_client_hours


def hourly_client_totals(activity: DataFrame) -> DataFrame:
    """Count distinct clients per hour on the new and legacy apps, plus the sum of the two.

    A client on both apps counts twice. Pings without a client id produce a row for their hour but
    are not counted. Both apps share one shuffle, so no join is needed to align their hours.
    """
    return count_clients_by_hour(aggregate_client_hours(activity))


def count_clients_by_hour(client_hours: DataFrame) -> DataFrame:
    """Count the rows from ``aggregate_client_hours`` by hour and app."""
    has_client_id = F.col("client_id").isNotNull()
    migrated_count, legacy_count = (
        F.count_if(has_client_id & F.col(app)) for app in ("migrated", "legacy")
    )
    counts = client_hours.groupBy("hour").agg(
        migrated_count.alias("migrated_client_count"),
        legacy_count.alias("unmigrated_client_count"),
        (migrated_count + legacy_count).alias("client_count"),
    )
    return counts.select(date_of("hour"), "*")
