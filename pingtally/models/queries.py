"""Entry points that run the models on a folder of input tables. Models are saved to scratch."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pingtally.analysis.retries import failure_transitions
from pingtally.dates import DAY, TODAY, DateRange
from pingtally.models import first_runs
from pingtally.models.change_points import segment_by_failure_rate
from pingtally.models.clusters import cluster_clients
from pingtally.models.eventual_success import compute_success_probabilities
from pingtally.models.forecast import hourly_forecast
from pingtally.models.next_try import recovery_chances
from pingtally.models.projection import project_failure_rates
from pingtally.models.root_causes import find_root_causes, find_failure_spikes
from pingtally.sinks.scratch import create_scratch_folder
from pingtally.sources.pings import PingSource

# Default train/test split: models train on pings before this date and score the rest.
CUTOFF = date(2020, 2, 1)


def failure_risk_model(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each new client's first-migration failure risk, to guide a staged rollout."""
    return _fit_and_score_at_cutoff(first_runs.failure_risks, spark, folder, cutoff)


def duration_model(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each new client's first-migration duration, for the progress shown to users."""
    return _fit_and_score_at_cutoff(
        first_runs.expected_durations, spark, folder, cutoff
    )


def retry_success_model(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that a failed component's next attempt succeeds, to guide retries."""
    return _fit_and_score_at_cutoff(recovery_chances, spark, folder, cutoff)


def eventual_success_chance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the probability that retries eventually succeed, for each failure code."""
    return compute_success_probabilities(
        failure_transitions(PingSource(spark, folder).pings("migration"))
    )


def rollout_failure_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Return each component's observed failure rate and its projection for unmigrated clients."""
    source = PingSource(spark, folder)
    return project_failure_rates(source.pings("migration"), source.legacy_pings())


def failure_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster clients with failures into six typical profiles for triage."""
    return cluster_clients(PingSource(spark, folder).pings("migration"))


def client_volume_forecast(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return forecast and actual client counts per hour and app for the two days before today."""
    last_two_days = DateRange(today - 2 * DAY, today - DAY)
    return hourly_forecast(PingSource(spark, folder).activity(), last_two_days)


def failure_rate_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Segment each component's history into periods with a stable failure rate."""
    return segment_by_failure_rate(PingSource(spark, folder).pings("migration"))


def failure_root_causes(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Find the few attribute combinations that explain each spike in a component's failure rate."""
    source = PingSource(spark, folder)
    pings = source.unified(today)
    return find_root_causes(pings, source.reasons, find_failure_spikes(pings))


def _fit_and_score_at_cutoff(
    model: Callable[[DataFrame, date, str], DataFrame],
    spark: SparkSession,
    folder: str,
    cutoff: date,
) -> DataFrame:
    """Fit a model on the pings before ``cutoff``, save it, and score the later pings."""
    pings = PingSource(spark, folder).pings("migration")
    return model(pings, cutoff, f"{create_scratch_folder(spark)}/model")
