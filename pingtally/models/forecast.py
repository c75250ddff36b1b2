"""Forecast hourly client counts for each app."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtally.dates import DAY, DateRange, midnight
from pingtally.functions.time import HOUR_SECONDS, submission_hour
from pingtally.models.shipping import register_pickle_by_value
from pingtally.operators.activity import LEGACY, MIGRATED, app_side
from pingtally.operators.series import build_time_spine

register_pickle_by_value(__name__)

# Search grid for the daily model: level smoothing (alpha), trend smoothing (beta) and trend
# damping (phi).
_SMOOTHING_PARAM_GRID = list(
    product((0.2, 0.4, 0.6, 0.8, 1), (0, 0.1, 0.2, 0.4, 0.6), (0.6, 0.8, 0.9, 0.98))
)

# Number of top parameter sets to average, and the daily decay factor applied to past errors.
_SETTINGS_KEPT, _ERROR_MEMORY = 10, 0.9

# Weight of each day relative to the next when estimating the hourly profile.
_HOURLY_PROFILE_DECAY = 0.85

# Shrinkage of a day-of-week factor towards 1 is multiplied by this for each week observed.
_WEEKLY_SHRINKAGE = 0.25


def hourly_forecast(activity: DataFrame, date_range: DateRange) -> DataFrame:
    """Return ``actual`` and ``forecast`` client counts per app and hour in ``date_range``.

    The forecast multiplies a daily level with a damped trend, a day-of-week factor and the hour's
    typical share of the day. It is fitted per app on one row per hour before ``date_range``.
    """
    origin = int(midnight(date_range.first).timestamp())
    days_ahead = len(date_range.dates())

    def forecast_app(app_counts: pa.Table) -> pa.Table:
        return _forecast_side(app_counts, days_ahead)

    counts = (
        activity.filter(F.col("submission_timestamp") < midnight(date_range.last + DAY))
        .groupBy(app_side(), submission_hour())
        .agg(F.count_distinct("client_id").alias("actual"))
    )
    time_spine = build_time_spine(
        activity.sparkSession, date_range, HOUR_SECONDS, "hour"
    ).withColumns({"side": F.explode(F.lit([MIGRATED, LEGACY])), "actual": F.lit(0)})
    hours_ahead = F.floor((F.unix_seconds("hour") - origin) / HOUR_SECONDS)
    schema = "side string, hour bigint, actual bigint, forecast double"
    return (
        counts.unionByName(time_spine)
        .withColumn("hour", hours_ahead)
        .groupBy("side")
        .applyInArrow(forecast_app, schema)
        .withColumn("hour", F.timestamp_seconds(F.col("hour") * HOUR_SECONDS + origin))
    )


def _forecast_side(counts: pa.Table, days_ahead: int) -> pa.Table:
    """Forecast one app. Hours are offsets from the forecast origin, so past hours are negative."""
    hours = counts["hour"].to_numpy()
    history_days = -(hours.min() // 24)
    series = np.zeros((history_days + days_ahead) * 24, dtype=np.int64)
    np.add.at(series, hours + history_days * 24, counts["actual"].to_numpy())
    history, actual = np.split(series, [history_days * 24])
    return pa.table(
        {
            "side": [counts["side"][0].as_py()] * len(actual),
            "hour": np.arange(len(actual)),
            "actual": actual,
            "forecast": forecast_days(history.reshape(-1, 24), days_ahead).ravel(),
        }
    )


def forecast_days(history: np.ndarray, days_ahead: int) -> np.ndarray:
    """Forecast the next ``days_ahead`` days. The history and result both have shape (days, 24)."""
    if not history.any():
        return np.zeros((days_ahead, 24))
    daily_totals = history.sum(axis=1)
    history_days = len(history)
    seasonality = _estimate_weekly_seasonality(daily_totals)[
        np.arange(history_days + days_ahead) % 7
    ]
    levels = _forecast_damped_trend(
        daily_totals / seasonality[:history_days], days_ahead
    ).clip(min=0)
    hourly_profile = (
        np.average(
            history,
            axis=0,
            weights=_HOURLY_PROFILE_DECAY ** np.arange(history_days)[::-1],
        )
        + 1e-9
    )
    return np.outer(
        levels * seasonality[history_days:], hourly_profile / hourly_profile.sum()
    )


def _forecast_damped_trend(series: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast by exponential smoothing with a damped linear trend (Gardner and McKenzie, 1985).

    Evaluates the whole grid at once and averages the forecasts with the lowest one-step errors.
    """
    alpha, beta, phi = np.array(_SMOOTHING_PARAM_GRID).T
    trend = error = np.zeros(len(_SMOOTHING_PARAM_GRID))
    level = trend + series[0]
    for value in series[1:]:
        trend = trend * phi
        residual = value - level - trend
        error = error * _ERROR_MEMORY + np.abs(residual)
        level = level + trend + alpha * residual
        trend = trend + beta * alpha * residual
    forecasts = level + trend * np.cumsum(
        phi ** np.arange(1, horizon + 1)[:, None], axis=0
    )
    return forecasts[:, np.argsort(error, kind="stable")[:_SETTINGS_KEPT]].mean(axis=1)


def _estimate_weekly_seasonality(daily_totals: np.ndarray) -> np.ndarray:
    """Estimate seven day-of-week factors as ratios to the centered 7-day moving average.

    Factors based on fewer weeks are shrunk more strongly towards 1, so seasonality gains influence
    as the history grows.
    """
    cum_totals = np.cumsum([0, *daily_totals])
    moving_avg = (cum_totals[7:] - cum_totals[:-7]) / 7
    weekdays = (3 + np.arange(len(moving_avg))) % 7
    observed, baseline, n_weeks = (
        np.bincount(weekdays, weights, 7)
        for weights in (daily_totals[3:-3], moving_avg, None)
    )
    return ((observed + 1) / (baseline + 1)) ** (1 - _WEEKLY_SHRINKAGE**n_weeks)
