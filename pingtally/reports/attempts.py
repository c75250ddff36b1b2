"""Reports that count each client once, at the minute of its first migration attempt.

A component counts as failed for a client if any of its pings in the run reports that failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtally.functions.component_sets import has, outcome_counts
from pingtally.functions.metrics import failed_mask
from pingtally.functions.time import MINUTE_SECONDS, date_of, utc_floor
from pingtally.reports.grain import Grain
from pingtally.sources.schemas import COMPONENTS

# The dashboard expects an abbreviated column name for this component.
_SHORT_NAMES = {"telemetry_identifiers": "telemetry_ids"}
FAILED_COUNT_COLUMNS = {
    name: f"{_SHORT_NAMES.get(name, name)}_failed_count" for name in COMPONENTS
}


def attempts_by_minute(pings: DataFrame, grain: Grain = Grain.RANGE) -> DataFrame:
    """Count clients by first-attempt minute and by whether none, some or all components failed."""
    return count_outcomes_by_minute(get_client_first_attempts(pings, grain))


def attempts_by_minute_build(pings: DataFrame, grain: Grain = Grain.RANGE) -> DataFrame:
    """``attempts_by_minute`` per build of the app. A client counts once on every build it used."""
    build = F.col("client_info.app_build").alias("app_build")
    return count_outcomes_by_minute(
        get_client_first_attempts(pings, grain, build), "app_build"
    )


def component_failure_counts(pings: DataFrame, grain: Grain = Grain.RANGE) -> DataFrame:
    """Count the clients that failed each component, by first-attempt minute."""
    counts = (
        F.count_if(has("failed", component)).alias(column)
        for component, column in FAILED_COUNT_COLUMNS.items()
    )
    return (
        get_client_first_attempts(pings, grain)
        .groupBy("minute")
        .agg(*counts)
        .select(date_of("minute"), "*")
    )


def get_client_first_attempts(
    pings: DataFrame, grain: Grain = Grain.RANGE, *group_cols: Column
) -> DataFrame:
    """Return each client's first ping ``minute`` and its bitmask of ``failed`` components."""
    return pings.groupBy(*grain.client_key(), *group_cols).agg(
        utc_floor(F.min("submission_timestamp"), MINUTE_SECONDS).alias("minute"),
        F.bit_or(failed_mask()).alias("failed"),
    )


def count_outcomes_by_minute(first_attempts: DataFrame, *group_cols: str) -> DataFrame:
    """Count the rows from ``get_client_first_attempts`` by minute and outcome."""
    counts = first_attempts.groupBy("minute", *group_cols).agg(
        *outcome_counts("failed")
    )
    return counts.select(date_of("minute"), "*")
