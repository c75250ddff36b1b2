"""Predict the outcome of a client's first migration from its app build, OS version and device.

Each model is trained on clients that first migrated before a cutoff and scores the later ones, so
its out-of-time errors match those it would have made in production.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtally.dates import midnight
from pingtally.functions.metrics import failed_mask, total_duration
from pingtally.models import regression
from pingtally.operators.clients import filter_identified_clients
from pingtally.operators.documents import PING_ORDER, get_earliest_rows, ping_order
from pingtally.sinks.scratch import checkpointed

FEATURES = ("app_build", "os_version", "device_model")


def failure_risks(pings: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Return the first-run ``failed`` label and predicted ``risk`` for each post-cutoff client."""
    train_df, test_df = _split_first_runs(
        pings, cutoff, (failed_mask() != 0).alias("failed")
    )
    regression.fit_logistic_regression(train_df, FEATURES, "failed", model_path)
    return regression.with_predicted_probability(test_df, model_path, "risk").select(
        "client_id", "failed", "risk"
    )


def expected_durations(pings: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Return each post-cutoff client's first-run ``total_duration`` and its ``predicted`` value.

    Durations span orders of magnitude, so the model is fitted on log duration. Runs whose total is
    not a positive 64-bit integer carry no usable timing information and are excluded.
    """
    duration = total_duration().try_cast("bigint").alias("total_duration")
    train_df, test_df = (
        runs.filter(F.col("total_duration") > 0)
        for runs in _split_first_runs(pings, cutoff, duration)
    )
    regression.fit_linear_regression(
        train_df, FEATURES, F.log("total_duration"), model_path
    )
    return regression.with_predicted_value(test_df, model_path, "log_duration").select(
        "client_id", "total_duration", F.exp("log_duration").alias("predicted")
    )


def _split_first_runs(
    pings: DataFrame, cutoff: date, label: Column
) -> tuple[DataFrame, DataFrame]:
    """Split clients' earliest pings, with ``label``, into train (before cutoff) and test sets."""
    runs = filter_identified_clients(pings).select("client_info.*", *PING_ORDER, label)
    first_runs = checkpointed(
        get_earliest_rows(runs, ["client_id"], ping_order()).drop("document_id")
    )
    is_before_cutoff = F.col("submission_timestamp") < midnight(cutoff)
    return first_runs.filter(is_before_cutoff), first_runs.filter(~is_before_cutoff)
