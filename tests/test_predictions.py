"""Test that the predictive models roughly match or beat simple baselines on holdout data."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from pingtally.models import queries
from pingtally.models.forecast import forecast_days
from pingtally.plain_sql import expand_subqueries
from tests.support.awkward import generate_edge_case_tables
from tests.support.results import to_arrow_table, assert_same, rows, run_sql
from tests.support.tables import at, make_migration_ping, write_tables

FIRST_RUNS_SQL = """
    SELECT client_id, coalesce('=' || device_model, '') AS segment,
        submitted < '2020-02-01' AS known, NOT known AS scored, len(failed) > 0 AS failed,
        try_cast(list_sum(durations) AS BIGINT) AS total_duration
    FROM ${migration_rows} WHERE side = 'stable' AND client_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY submitted, document_id) = 1"""
TIMED_FIRST_RUNS_SQL = f"SELECT * FROM ({FIRST_RUNS_SQL}) WHERE total_duration > 0"
RETRIED_FAILURES_SQL = """
    SELECT document_id, component, concat(component, failure_code) AS segment,
        lead(submitted) OVER in_order < '2020-02-01' AS known, submitted >= '2020-02-01' AS scored,
        NOT lead(flag) OVER in_order AS recovered
    FROM ${component_rows}
    WHERE side = 'stable' AND first_copy AND client_id IS NOT NULL AND flag IS NOT NULL
    WINDOW in_order AS (PARTITION BY client_id, component ORDER BY submitted, document_id)
    QUALIFY flag AND recovered IS NOT NULL"""
HOURLY_CLIENTS_SQL = """
    SELECT CASE WHEN migrated THEN 'migrated' ELSE 'legacy' END, hour, count(DISTINCT client_id)
    FROM ${stable_activity} GROUP BY ALL"""


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def get_train_and_scored_holdout(
    result, examples_sql: str, folder: str
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Assert that exactly the holdout set was scored; return the training and scored holdout sets."""
    result = to_arrow_table(result)
    expected = run_sql(expand_subqueries(examples_sql), folder)
    join_keys = result.column_names[:-1]
    assert_same(
        result.select(join_keys), expected.filter(expected["scored"]).select(join_keys)
    )
    expected = expected.to_pandas()
    return expected[expected["known"]], expected.merge(result.to_pandas(), on=join_keys)


def log_loss(labels: pd.Series, probabilities: pd.Series) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_failure_risk(spark, folder, large_sample):
    train, holdout = get_train_and_scored_holdout(
        queries.failure_risk_model(spark, folder), FIRST_RUNS_SQL, folder
    )
    assert holdout["risk"].between(0, 1, inclusive="neither").all()
    if folder == large_sample:
        overall_rate = train["failed"].mean()
        by_device = train.groupby("segment")["failed"]
        smoothed_rates = (by_device.sum() + 20 * overall_rate) / (
            by_device.count() + 20
        )
        baseline = holdout["segment"].map(smoothed_rates).fillna(overall_rate)
        assert log_loss(holdout["failed"], holdout["risk"]) <= 1.03 * log_loss(
            holdout["failed"], baseline
        )


def test_expected_duration(spark, folder, large_sample):
    result = queries.duration_model(spark, folder)
    train, holdout = get_train_and_scored_holdout(result, TIMED_FIRST_RUNS_SQL, folder)
    assert holdout["predicted"].between(0, math.inf, inclusive="neither").all()
    if folder == large_sample:
        log_train = np.log(train["total_duration"])
        log_actual = np.log(holdout["total_duration"])
        baseline = (
            holdout["segment"]
            .map(log_train.groupby(train["segment"]).mean())
            .fillna(log_train.mean())
        )
        mae = (np.log(holdout["predicted"]) - log_actual).abs().mean()
        assert mae <= 1.05 * (baseline - log_actual).abs().mean()


def test_recovery_probability(spark, folder, large_sample):
    result = queries.retry_success_model(spark, folder)
    train, holdout = get_train_and_scored_holdout(result, RETRIED_FAILURES_SQL, folder)
    assert holdout["chance"].between(0, 1, inclusive="neither").all()
    if folder == large_sample:
        by_code = train.groupby("segment")["recovered"]
        recovered = holdout["recovered"]
        baseline = (
            holdout["segment"]
            .map((by_code.sum() + 1) / (by_code.count() + 2))
            .fillna(0.5)
        )
        assert log_loss(recovered, holdout["chance"]) <= 1.05 * log_loss(
            recovered, baseline
        )


@pytest.mark.parametrize(
    "earlier", [[], [make_migration_ping("known", "01-20", durations={"fxa": 9})]]
)
def test_models_score_with_little_or_no_training_data(spark, make_source, earlier):
    holdout_ping = make_migration_ping(
        "new", "02-02", device="Unseen", fxa=True, durations={"fxa": 5}
    )
    folder = make_source(migration_stable=[*earlier, holdout_ping]).folder
    ((_, _, risk),) = rows(queries.failure_risk_model(spark, folder))
    ((_, _, predicted),) = rows(queries.duration_model(spark, folder))
    assert 0 < risk < 1 and 0 < predicted < math.inf


def test_holdout_metrics_do_not_leak_into_risk_scores(spark, awkward, tmp_path):
    pings = [
        (
            ping | {"metrics": None}
            if ping["submission_timestamp"] >= at("02-01")
            else ping
        )
        for ping in generate_edge_case_tables(seed=1)["migration_stable"]
    ]
    input_dirs = (awkward, write_tables(tmp_path, migration_stable=pings))
    assert_same(
        *(queries.failure_risk_model(spark, path).drop("failed") for path in input_dirs)
    )


def test_client_forecast(spark, folder, large_sample):
    counts = {
        (s, h): n
        for s, h, n in rows(run_sql(expand_subqueries(HOURLY_CLIENTS_SQL), folder))
    }
    result = rows(queries.client_volume_forecast(spark, folder))
    hours = [at("02-07") + timedelta(hours=offset) for offset in range(48)]
    assert len(result) == 96
    for side in ("migrated", "legacy"):
        _, forecast_hours, actual, forecast = zip(
            *(row for row in result if row[0] == side)
        )
        assert list(zip(forecast_hours, actual)) == [
            (hour, counts.get((side, hour), 0)) for hour in hours
        ]
        assert all(0 <= value < math.inf for value in forecast)
        if folder == large_sample:
            baseline = [counts.get((side, hour.replace(day=6)), 0) for hour in hours]
            mae, baseline_mae = (
                np.abs(np.subtract(p, actual)).mean() for p in (forecast, baseline)
            )
            assert mae <= 1.2 * baseline_mae


def test_future_data_does_not_leak_into_forecast(spark, awkward, tmp_path):
    train_tables = {
        name: [ping for ping in pings if ping["submission_timestamp"] < at("02-07")]
        for name, pings in generate_edge_case_tables(seed=1).items()
    }
    input_dirs = (awkward, write_tables(tmp_path, **train_tables))
    assert_same(
        *(
            queries.client_volume_forecast(spark, path).drop("actual")
            for path in input_dirs
        )
    )


def test_forecast_captures_weekly_seasonality():
    week = np.outer([10, 10, 10, 10, 10, 15, 20], 100 + np.arange(24))
    hourly_counts = np.tile(week, (5, 1))
    assert forecast_days(hourly_counts[:-2], 2) == pytest.approx(
        hourly_counts[-2:], rel=0.01
    )


@pytest.mark.parametrize("known", range(20, 41, 3))
def test_forecast_beats_naive_baseline_on_logistic_growth(known):
    day_index = np.arange(known + 2)
    totals = (
        np.where(day_index % 7 >= 5, 0.85, 1)
        * 10**6
        / (1 + np.exp((20 - day_index) / 5))
    )
    hourly_counts = np.outer(totals, 1 + np.arange(24) / 24)
    mae, baseline_mae = (
        np.abs(prediction - hourly_counts[known:]).mean()
        for prediction in (
            forecast_days(hourly_counts[:known], 2),
            hourly_counts[known - 1],
        )
    )
    assert mae < baseline_mae
