"""Predefined approximate queries that run on a folder of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pingtally.dates import DAY, HISTORY_START, TODAY, DateRange
from pingtally.estimates import active_clients, distributions, sampling
from pingtally.operators.activity import ACTIVE_WINDOWS
from pingtally.sinks.scratch import create_scratch_folder
from pingtally.sources.pings import PingSource


def hourly_client_totals_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct clients per hour for each app, without shuffling any client ids."""
    return active_clients.estimate_hourly_clients(PingSource(spark, folder).activity())


def rolling_clients_approx(
    spark: SparkSession, folder: str, start: date = HISTORY_START, today: date = TODAY
) -> DataFrame:
    """Store sketches per date and app, and use them to estimate 1, 7 and 28-day active clients."""
    date_range = DateRange(start, today - DAY)
    path = f"{create_scratch_folder(spark)}/client_summaries"
    input_range = date_range.with_windows(ACTIVE_WINDOWS)
    sketch_table = active_clients.backfill_daily_sketches(
        PingSource(spark, folder), path, input_range
    )
    return active_clients.estimate_rolling_clients(sketch_table.read(), date_range)


def duration_percentiles_approx(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Estimate daily percentiles of each component's duration, for trend lines."""
    return distributions.estimate_daily_percentiles(
        PingSource(spark, folder).unified(today)
    )


def heavy_clients_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find client ids with an outsized share of the pings, such as cloned devices and test rigs."""
    return distributions.find_heavy_hitters(
        PingSource(spark, folder).pings("migration")
    )


def client_sample(spark: SparkSession, folder: str, share: float = 0.1) -> DataFrame:
    """Write all pings for a deterministic sample of clients and return their ping counts."""
    sample = sampling.write_sample(
        PingSource(spark, folder), create_scratch_folder(spark), share
    )
    return sampling.count_pings_per_client(sample)
