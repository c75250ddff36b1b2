"""Entry points that run each analysis on a folder of input tables.

Queries that use only migration pings and take ``today`` read stable pings for earlier dates and
live pings for that date. The others read the full stable tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pingtally.analysis import (
    adoption,
    durations,
    failures,
    journeys,
    outcomes,
    retries,
)
from pingtally.dates import DAY, HISTORY_START, TODAY, DateRange
from pingtally.operators.activity import ACTIVE_WINDOWS
from pingtally.operators.totals import with_share
from pingtally.sinks.scratch import create_scratch_folder
from pingtally.sinks.tables import write_new_table
from pingtally.sources.pings import PingSource


def outcome_rollup(
    spark: SparkSession, folder: str, start: date = HISTORY_START, today: date = TODAY
) -> DataFrame:
    """Return client outcomes by date and build, with subtotals and a grand total."""
    return outcomes.rollup_by_date_and_build(
        PingSource(spark, folder).unified(today, start)
    )


def attempts_dense_series(
    spark: SparkSession, folder: str, start: date = HISTORY_START, today: date = TODAY
) -> DataFrame:
    """Return gap-filled attempts per minute, with a running total and a rolling success rate."""
    pings = PingSource(spark, folder).unified(today, start)
    return outcomes.dense_minute_series(pings, DateRange(start, today))


def segment_outcomes(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return migration failure rates by OS version and device model."""
    return outcomes.failure_rate_by_segment(PingSource(spark, folder).unified(today))


def top_failure_reasons(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return the top three failure reasons by affected clients, per date and component."""
    source = PingSource(spark, folder)
    return failures.rank_failure_reasons(source.unified(today), source.reasons)


def component_scorecard(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Summarize clients, failure rate, top reason and mean duration per component and version."""
    source = PingSource(spark, folder)
    return failures.build_scorecard(source.unified(today), source.reasons)


def build_regressions(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Flag builds where a component's failure rate rose significantly from the previous build."""
    return failures.detect_build_regressions(PingSource(spark, folder).unified(today))


def failure_spikes(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Return hourly failures per component, flagging spikes relative to the preceding 24 hours."""
    return failures.detect_hourly_spikes(PingSource(spark, folder).unified(today))


def frequent_failure_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find sets of components that often fail for the same client, suggesting shared causes."""
    return failures.find_frequent_itemsets(PingSource(spark, folder).pings("migration"))


def duration_percentiles(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return exact duration percentiles by component, version and failure status."""
    return durations.compute_exact_percentiles(PingSource(spark, folder).unified(today))


def duration_shift_by_version(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Measure duration distribution drift between consecutive versions of each component."""
    return durations.compute_duration_drift_by_version(
        PingSource(spark, folder).unified(today)
    )


def retry_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Measure retry effectiveness: recoveries and relapses by component and attempt number."""
    return retries.recovery_by_attempt(PingSource(spark, folder).pings("migration"))


def reason_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count next-attempt outcomes per failure code to distinguish transient and persistent errors."""
    transitions = retries.failure_transitions(
        PingSource(spark, folder).pings("migration")
    )
    return with_share(transitions, ["component", "failure_code"], "transitions")


def stuck_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Find clients whose last three or more attempts at a component all failed, for follow-up."""
    source = PingSource(spark, folder)
    return retries.find_failure_streaks(source.pings("migration"), source.reasons)


def time_to_recover(spark: SparkSession, folder: str) -> DataFrame:
    """Return failure episode counts and time to recovery per component."""
    return retries.summarize_failure_episodes(
        PingSource(spark, folder).pings("migration")
    )


def recovery_by_upgrade(spark: SparkSession, folder: str) -> DataFrame:
    """Compare retry success with and without a build upgrade."""
    return retries.recovery_by_build(PingSource(spark, folder).pings("migration"))


def version_adoption(
    spark: SparkSession, folder: str, start: date = HISTORY_START, today: date = TODAY
) -> DataFrame:
    """Count clients per component and migration version at the end of each day."""
    pings = PingSource(spark, folder).unified(today)
    return adoption.count_clients_per_version(pings, DateRange(start, today))


def adoption_curve(
    spark: SparkSession, folder: str, start: date = HISTORY_START, today: date = TODAY
) -> DataFrame:
    """Count newly migrated, total migrated and waiting clients per day, through yesterday."""
    date_range = DateRange(start, today - DAY)
    return adoption.daily_adoption(PingSource(spark, folder).activity(), date_range)


def rolling_clients(
    spark: SparkSession, folder: str, start: date = HISTORY_START, today: date = TODAY
) -> DataFrame:
    """Return exact 1-, 7- and 28-day active client counts for each app, through yesterday."""
    date_range = DateRange(start, today - DAY)
    activity = PingSource(spark, folder).activity(
        [date_range.with_windows(ACTIVE_WINDOWS)]
    )
    return adoption.active_clients(activity, date_range)


def hourly_client_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly client totals, deduplicating clients seen on both apps in the same hour."""
    return adoption.hourly_overlap(PingSource(spark, folder).activity())


def time_to_migrate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the share of unmigrated legacy clients by elapsed days, censoring inactive ones."""
    return adoption.estimate_legacy_survival(PingSource(spark, folder).activity())


def migration_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count legacy clients that attempted the migration, launched the new app and stayed on it."""
    return journeys.build_migration_funnel(PingSource(spark, folder).activity())


def retention_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily cohort retention on the new and legacy apps by migration outcome."""
    source = PingSource(spark, folder)
    return journeys.compute_cohort_retention(
        source.pings("migration"), source.activity()
    )


def fallback_by_component(spark: SparkSession, folder: str) -> DataFrame:
    """Return rates of fallback to the legacy app by failed component, to help prioritize fixes."""
    source = PingSource(spark, folder)
    return journeys.fallbacks(source.pings("migration"), source.legacy_pings())


def client_app_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Write each client's app usage intervals to a table and return it."""
    intervals = journeys.build_app_intervals(PingSource(spark, folder).activity())
    return write_new_table(intervals, f"{create_scratch_folder(spark)}/app_intervals")


def outcomes_by_legacy_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return migration failures by the client's last seen legacy app version."""
    source = PingSource(spark, folder)
    return journeys.failures_by_legacy_version(
        source.pings("migration"), source.legacy_pings()
    )
