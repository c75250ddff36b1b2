"""Change point detection on component failure rates, to date regressions, outages and fixes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtally.functions.arithmetic import ratio
from pingtally.functions.time import submission_hour
from pingtally.models.shipping import register_pickle_by_value
from pingtally.operators.components import count_attempts

register_pickle_by_value(__name__)

# The penalty per period is this value times ln(attempts + 1), to suppress spurious change points.
PERIOD_PENALTY = 5


def segment_by_failure_rate(pings: DataFrame) -> DataFrame:
    """Segment each component's hourly series into periods of constant failure rate.

    The segmentation minimizes the binomial deviance plus a penalty per period. Each component is
    processed as one group with one row per hour.
    """
    schema = "component string, first_hour bigint, last_hour bigint, attempts bigint, failures bigint"
    return (
        count_attempts(pings, submission_hour())
        .withColumn("hour", F.unix_seconds("hour"))
        .groupBy("component")
        .applyInArrow(_segment_series, schema)
        .withColumns(
            {name: F.timestamp_seconds(name) for name in ("first_hour", "last_hour")}
        )
        .withColumn("failure_rate", ratio("failures", "attempts"))
    )


def _segment_series(series: pa.Table) -> pa.Table:
    series = series.sort_by("hour")
    hours, attempts, failures = (
        series[c].to_numpy() for c in ("hour", "attempts", "failures")
    )
    starts = period_starts(attempts, failures)
    return pa.table(
        {
            "component": series["component"].take(starts),
            "first_hour": hours[starts],
            "last_hour": np.maximum.reduceat(hours, starts),
            "attempts": np.add.reduceat(attempts, starts),
            "failures": np.add.reduceat(failures, starts),
        }
    )


def period_starts(attempts: np.ndarray, failures: np.ndarray) -> list[int]:
    """Return the start index of each period in the minimum-cost segmentation.

    Uses PELT: optimal partitioning with exact pruning (Killick, Fearnhead and Eckley, 2012).
    """
    cum_attempts, cum_failures = (
        np.concatenate([[0], np.cumsum(counts)]) for counts in (attempts, failures)
    )
    penalty = PERIOD_PENALTY * np.log(cum_attempts[-1] + 1)
    min_cost = np.zeros(len(cum_attempts))
    last_start = np.zeros(len(cum_attempts), dtype=int)
    candidates = np.array([0])
    for end in range(1, len(cum_attempts)):
        deviance = _binomial_deviance(
            cum_attempts[end] - cum_attempts[candidates],
            cum_failures[end] - cum_failures[candidates],
        )
        costs = min_cost[candidates] + deviance
        min_cost[end], last_start[end] = (
            costs.min() + penalty,
            candidates[costs.argmin()],
        )
        candidates = np.append(candidates[costs <= min_cost[end]], end)

    starts = [int(last_start[-1])]
    while starts[-1] > 0:
        starts.append(int(last_start[starts[-1]]))
    return starts[::-1]


def _binomial_deviance(attempts: np.ndarray, failures: np.ndarray) -> np.ndarray:
    outcomes = np.stack([failures, attempts - failures])
    return -2 * (outcomes * np.log(np.maximum(outcomes, 1) / attempts)).sum(axis=0)
