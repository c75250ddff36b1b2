"""Client journeys between the legacy and new apps, including funnels, retention and fallbacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingtally.functions.arithmetic import ratio
from pingtally.functions.component_sets import has, outcome
from pingtally.functions.metrics import failed_mask
from pingtally.functions.time import DAY_SECONDS, add_seconds, submission_date, utc_date
from pingtally.operators.activity import LEGACY, app_side
from pingtally.operators.clients import filter_identified_clients
from pingtally.operators.components import per_component
from pingtally.operators.sequences import Sequences, after, before
from pingtally.sources.schemas import COMPONENTS

# How long the app version reported by a legacy ping remains valid.
LEGACY_VERSION_LOOKBACK_SECONDS = 7 * DAY_SECONDS


def build_migration_funnel(activity: DataFrame) -> DataFrame:
    """Count legacy clients reaching each funnel step, by the date of their first legacy ping.

    The steps are a migration ping (attempted), then a launch of the new app (launched), then no
    more legacy pings (stayed). ``unreported`` clients launched the new app without a migration ping.
    """
    timestamp = F.col("submission_timestamp")
    # Break timestamp ties by funnel step order.
    step = F.when(_is_kind(LEGACY), 0).when(_is_kind("migration"), 1).otherwise(2)
    legacy_ts, attempt_ts, launch_ts = (
        F.when(F.col("step") == index, timestamp) for index in range(3)
    )

    steps = activity.select("client_id", timestamp, step.alias("step"))
    sequences = _build_client_sequences(steps, "step")
    pings = sequences.annotate(
        sequences.merge_ties(steps),
        entry=before(legacy_ts, F.min),
        tried=before(attempt_ts, F.max),
    )
    clients = pings.groupBy("client_id").agg(
        F.min(legacy_ts).alias("entry"),
        F.min(F.when(F.col("tried") >= F.col("entry"), launch_ts)).alias("launch"),
        F.max(legacy_ts).alias("last_legacy"),
        F.max(attempt_ts).alias("last_attempt"),
        F.max(launch_ts).alias("last_start"),
    )
    attempted = (F.col("last_attempt") >= F.col("entry")).eqNullSafe(True)
    return (
        clients.filter(F.isnotnull("entry"))
        .groupBy(utc_date("entry").alias("entry_date"))
        .agg(
            F.count("*").alias("entered"),
            F.count_if(attempted).alias("attempted"),
            F.count("launch").alias("launched"),
            F.count_if(F.col("launch") >= F.col("last_legacy")).alias("stayed"),
            F.count_if((F.col("last_start") >= F.col("entry")) & ~attempted).alias(
                "unreported"
            ),
        )
    )


def compute_cohort_retention(
    migration_pings: DataFrame, activity: DataFrame
) -> DataFrame:
    """Compute daily retention on each app by cohort: first migration date and that day's outcome."""
    launches = activity.filter(~_is_kind("migration")).select(
        "client_id", submission_date(), "kind"
    )
    attempts = filter_identified_clients(migration_pings).select(
        "client_info.client_id", submission_date(), failed_mask().alias("failed")
    )
    client_days = (
        attempts.unionByName(launches, allowMissingColumns=True)
        .groupBy("client_id", "date")
        .agg(
            F.bit_or("failed").alias("failed"),
            F.bool_or(_is_kind("baseline")).alias("on_new_app"),
            F.bool_or(_is_kind(LEGACY)).alias("on_legacy_app"),
        )
    )
    # Both windows have one row per date in each partition (client and cohort, respectively).
    migration_day = F.when(F.isnotnull("failed"), F.struct("date", "failed"))
    first_day = F.min(migration_day).over(Window.partitionBy("client_id"))
    cohort_window = Window.partitionBy("cohort_date", "outcome").orderBy("days_after")
    return (
        client_days.withColumn("first_day", first_day)
        .filter(F.col("date") >= F.col("first_day.date"))
        .groupBy(
            F.col("first_day.date").alias("cohort_date"),
            outcome("first_day.failed").alias("outcome"),
            F.datediff("date", "first_day.date").alias("days_after"),
        )
        .agg(
            F.count("*").alias("cohort_size"),
            F.count_if("on_new_app").alias("on_new_app"),
            F.count_if("on_legacy_app").alias("on_legacy_app"),
        )
        .withColumn("cohort_size", F.first("cohort_size").over(cohort_window))
        .filter(
            (F.col("days_after") > 0)
            & (F.col("on_new_app") + F.col("on_legacy_app") > 0)
        )
    )


def fallbacks(migration_pings: DataFrame, legacy_pings: DataFrame) -> DataFrame:
    """Compare fallback rates of clients with and without a failure in each component.

    A client fell back if it sent a legacy ping after its first migration ping.
    """
    timestamp = F.col("submission_timestamp")
    attempts = migration_pings.select(
        "client_info.client_id",
        timestamp.alias("migrated_at"),
        failed_mask().alias("failed"),
    )
    legacy_launches = legacy_pings.select("client_id", timestamp.alias("on_legacy_at"))
    clients = (
        attempts.unionByName(legacy_launches, allowMissingColumns=True)
        .filter(F.isnotnull("client_id"))
        .groupBy("client_id")
        .agg(
            F.bit_or("failed").alias("failed"),
            (F.max("on_legacy_at") > F.min("migrated_at"))
            .eqNullSafe(True)
            .alias("fell_back"),
        )
    )

    def compute_fallback_metrics(component: str) -> Column:
        failed = has("failed", component)
        fell_back = F.col("fell_back")
        return F.struct(
            F.count_if(failed).alias("failed_clients"),
            F.count_if(failed & fell_back).alias("fell_back"),
            F.avg(F.when(failed, fell_back.cast("int"))).alias("fallback_rate"),
            F.avg(F.when(~failed, fell_back.cast("int"))).alias("rate_of_others"),
        ).alias(component)

    totals = clients.agg(*map(compute_fallback_metrics, COMPONENTS))
    return per_component(totals, figures=F.col).select("component", "figures.*")


def build_app_intervals(activity: DataFrame) -> DataFrame:
    """Split each client's history into numbered single-app intervals, the last one open-ended.

    Only the first ping of each interval is kept, along with the count of remaining pings. An
    interval's ping count is the difference between its remaining count and the next interval's.
    """
    pings = activity.drop("kind").withColumn("pings", F.lit(1))
    sequences = _build_client_sequences(pings, "migrated")
    interval_starts = (
        sequences.annotate(
            sequences.merge_ties(pings, pings=F.sum),
            was_migrated=before("migrated"),
            later=after("pings", F.sum),
        )
        .filter(~F.col("migrated").eqNullSafe(F.col("was_migrated")))
        .withColumn("to_come", F.col("pings") + F.zeroifnull("later"))
    )
    return sequences.annotate(
        sequences.reusable(interval_starts.drop("pings", "was_migrated", "later")),
        earlier=before(F.lit(1), F.sum),
        valid_to=after("submission_timestamp", F.min),
        left_over=after("to_come", F.max),
    ).select(
        "client_id",
        (F.zeroifnull("earlier") + 1).alias("interval_number"),
        app_side(),
        F.col("submission_timestamp").alias("valid_from"),
        "valid_to",
        (F.col("to_come") - F.zeroifnull("left_over")).alias("pings"),
    )


def failures_by_legacy_version(
    migration_pings: DataFrame, legacy_pings: DataFrame
) -> DataFrame:
    """Count migration pings and failures by the latest legacy version in the preceding week.

    This is an as-of join. Both ping types are unioned into one sequence per client, and each
    migration ping looks up the preceding legacy ping, which avoids a pairwise join.
    """
    attempts = migration_pings.select(
        "client_info.client_id",
        "submission_timestamp",
        F.lit(1).alias("pings"),
        (failed_mask() != 0).cast("int").alias("failed_pings"),
    )
    legacy_versions = legacy_pings.filter(F.isnotnull("client_id")).select(
        "client_id", "submission_timestamp", "document_id", "metadata.uri.app_version"
    )
    is_attempt = F.isnotnull("pings")
    pings = attempts.unionByName(legacy_versions, allowMissingColumns=True).withColumn(
        "is_run", is_attempt
    )
    sequences = _build_client_sequences(pings, "is_run", "document_id")
    matches = sequences.annotate(
        sequences.merge_ties(pings, pings=F.sum, failed_pings=F.sum),
        seen=before(
            F.when(~is_attempt, F.struct("submission_timestamp", "app_version"))
        ),
    )
    expires_at = add_seconds(
        "seen.submission_timestamp", LEGACY_VERSION_LOOKBACK_SECONDS
    )
    matched = (F.col("submission_timestamp") <= expires_at).eqNullSafe(True)
    version = F.when(matched, F.col("seen.app_version"))
    return (
        matches.filter(is_attempt)
        .groupBy(matched.alias("matched"), version.alias("legacy_version"))
        .agg(
            F.sum("pings").alias("pings"),
            F.count_distinct("client_id").alias("clients"),
            F.sum("failed_pings").alias("failed_pings"),
        )
        .withColumn("failure_rate", ratio("failed_pings", "pings"))
    )


def _build_client_sequences(pings: DataFrame, *tiebreaker_cols: str) -> Sequences:
    return Sequences.sampled(
        pings, ["client_id"], ["submission_timestamp", *tiebreaker_cols]
    )


def _is_kind(kind: str) -> Column:
    return F.col("kind") == kind
