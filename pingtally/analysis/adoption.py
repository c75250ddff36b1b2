"""Rollout adoption metrics over time.

Pings are first aggregated to one row per client, or per client and date, so the number of
downstream rows per client is bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingtally.dates import DateRange
from pingtally.functions import date_sets
from pingtally.functions.arithmetic import ratio
from pingtally.functions.metrics import version
from pingtally.functions.time import utc_date
from pingtally.operators.activity import (
    ACTIVE_WINDOWS,
    EITHER,
    LEGACY,
    MIGRATED,
    aggregate_client_hours,
)
from pingtally.operators.clients import filter_identified_clients
from pingtally.operators.components import per_component, stated
from pingtally.operators.series import dates_between, build_date_spine
from pingtally.operators.totals import with_share
from pingtally.sources.schemas import COMPONENTS

# An unmigrated client counts as waiting for this many days from each legacy ping.
WAITING_DAYS = 7


def count_clients_per_version(pings: DataFrame, date_range: DateRange) -> DataFrame:
    """Count clients per component and version at the end of each day in ``date_range``.

    A client's last reported version is forward-filled. Each version change emits a delta of +1 for
    the new version and -1 for the old, and only the aggregated deltas are exploded across dates.
    """

    def build_delta(version_col: str, delta: int) -> Column:
        return F.struct(
            F.col(version_col).alias("version"), F.lit(delta).alias("change")
        )

    version_counts = (
        _version_changes(filter_identified_clients(pings), date_range)
        .select(
            "date",
            "component",
            F.inline(F.array(build_delta("new", 1), build_delta("old", -1))),
        )
        .filter(F.col("version").isNotNull())
        .groupBy("date", "component", "version")
        .agg(F.sum("change").alias("change"))
        .withColumn("date", F.explode(dates_between(F.col("date"), date_range.last)))
        .groupBy("date", "component", "version")
        .agg(F.sum("change").alias("clients"))
        .filter(F.col("clients") > 0)
    )
    return with_share(version_counts, ["date", "component"], "clients")


def _version_changes(pings: DataFrame, date_range: DateRange) -> DataFrame:
    """Return the end-of-day version changes (``old`` to ``new``) for each client and component."""
    clamped_date = F.greatest(
        utc_date("submission_timestamp"), F.lit(date_range.first)
    ).alias("date")
    daily_versions = (
        pings.withColumns({name: version(name) for name in COMPONENTS})
        .groupBy("client_info.client_id", clamped_date)
        .agg(*(F.max(stated(name))["value"].alias(name) for name in COMPONENTS))
    )
    client_window = Window.partitionBy("client_id").orderBy("date")
    preceding_rows = client_window.rowsBetween(Window.unboundedPreceding, -1)
    versions = per_component(
        daily_versions,
        "date",
        new=F.col,
        old=lambda c: F.last(c, True).over(preceding_rows),
    )
    return versions.filter(F.isnotnull("new") & ~F.col("new").eqNullSafe(F.col("old")))


def daily_adoption(activity: DataFrame, date_range: DateRange) -> DataFrame:
    """Count newly migrated, total migrated and waiting legacy clients per day in ``date_range``.

    Clients are pre-aggregated by migration date and set of waiting dates, so only the group counts
    are exploded across the date range.
    """
    day = utc_date("submission_timestamp")
    migrated = F.col("migrated")
    history_counts = (
        activity.groupBy("client_id")
        .agg(
            F.min(F.when(migrated, day)).alias("moved_on"),
            date_sets.collect(F.when(~migrated, day), date_range, WAITING_DAYS).alias(
                "on_legacy_app"
            ),
        )
        .groupBy("moved_on", "on_legacy_app")
        .count()
        .withColumn(
            "date", F.explode(dates_between(F.lit(date_range.first), date_range.last))
        )
    )

    def count_clients(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    has_migrated = (F.col("moved_on") <= F.col("date")).eqNullSafe(True)
    return (
        build_date_spine(activity.sparkSession, date_range)
        .unionByName(history_counts, allowMissingColumns=True)
        .groupBy("date")
        .agg(
            count_clients(F.col("moved_on") == F.col("date")).alias("newly_migrated"),
            count_clients(has_migrated).alias("migrated_total"),
            count_clients(
                date_sets.contains("on_legacy_app", "date", date_range) & ~has_migrated
            ).alias("waiting"),
        )
        .withColumn(
            "migrated_share",
            ratio("migrated_total", F.col("migrated_total") + F.col("waiting")),
        )
    )


def active_clients(
    activity: DataFrame, date_range: DateRange, windows: Sequence[int] = ACTIVE_WINDOWS
) -> DataFrame:
    """Return exact active client counts per app side and day for each trailing window of days.

    Each client is shuffled once, with its set of active dates for each side and window.
    """
    day = utc_date("submission_timestamp")
    migrated = F.col("migrated")
    date_by_side = {
        MIGRATED: F.when(migrated, day),
        LEGACY: F.when(~migrated, day),
        EITHER: day,
    }
    active_date_sets = (
        F.struct(
            F.lit(side).alias("side"),
            F.lit(window).alias("window"),
            date_sets.collect(F.col(side), date_range, window).alias("dates"),
        )
        for side in date_by_side
        for window in windows
    )
    active_counts = (
        activity.withColumns(date_by_side)
        .groupBy("client_id")
        .agg(F.array(*active_date_sets).alias("calendars"))
        .select(F.inline("calendars"))
        .groupBy("side", "window", "dates")
        .count()
        .withColumn(
            "date", F.explode(dates_between(F.lit(date_range.first), date_range.last))
        )
        .filter(date_sets.contains("dates", "date", date_range))
    )

    def count_clients(window: int) -> Column:
        client_count = F.when(F.col("window") == window, F.col("count")).otherwise(0)
        return F.sum(client_count).alias(f"clients_{window}d")

    return (
        build_date_spine(activity.sparkSession, date_range)
        .withColumn("side", F.explode(F.lit(list(date_by_side))))
        .unionByName(active_counts, allowMissingColumns=True)
        .groupBy("date", "side")
        .agg(*map(count_clients, windows))
    )


def hourly_overlap(activity: DataFrame) -> DataFrame:
    """Count clients per hour: new app only, legacy app only, both, and the distinct total."""
    migrated = F.col("migrated")
    legacy = F.col("legacy")
    return (
        aggregate_client_hours(activity)
        .groupBy("hour")
        .agg(
            F.count_if(~legacy).alias("only_migrated"),
            F.count_if(~migrated).alias("only_legacy"),
            F.count_if(migrated & legacy).alias("on_both"),
            F.count("*").alias("distinct_clients"),
        )
    )


def estimate_legacy_survival(activity: DataFrame) -> DataFrame:
    """Return the Kaplan-Meier estimate of the share of unmigrated legacy clients by elapsed days.

    Days are measured from a client's first legacy ping. Clients that never migrate are censored at
    their last ping. Clients seen on the new app before their first legacy ping are excluded.
    """
    timestamp = F.col("submission_timestamp")
    migrated = F.col("migrated")
    elapsed_days = F.datediff(
        utc_date(F.coalesce("moved", "last_legacy")), utc_date("first_legacy")
    )
    event_counts = (
        activity.groupBy("client_id")
        .agg(
            F.min(F.when(~migrated, timestamp)).alias("first_legacy"),
            F.max(F.when(~migrated, timestamp)).alias("last_legacy"),
            F.min(F.when(migrated, timestamp)).alias("moved"),
        )
        .filter(F.col("first_legacy") <= F.coalesce("moved", "first_legacy"))
        .groupBy(elapsed_days.alias("days"))
        .agg(
            F.count("moved").alias("migrated"),
            F.count_if(F.isnull("moved")).alias("censored"),
        )
    )
    # These unpartitioned windows stay small: there is one row per elapsed day, not per client.
    at_risk = F.sum(migrated + F.col("censored")).over(Window.orderBy(F.desc("days")))
    survival = F.product(1 - migrated / F.col("at_risk")).over(Window.orderBy("days"))
    return event_counts.select(
        "days", at_risk.alias("at_risk"), "migrated", "censored"
    ).withColumn("still_legacy", survival)
