"""Check the descriptive models against naive reference implementations."""

import math
import random
import subprocess
import sys
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark import cloudpickle

from pingtally.models import queries
from pingtally.models.change_points import period_starts
from pingtally.models.eventual_success import compute_success_probabilities
from pingtally.models.linear_systems import NotConverged
from pingtally.plain_sql import load_sql, expand_subqueries
from pingtally.sources.schemas import COMPONENTS
from tests.support.results import to_records, rows, run_sql
from tests.support.tables import at, day, make_migration_ping


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_rows(statement: str, folder: str) -> list[tuple]:
    return rows(run_sql(expand_subqueries(statement), folder))


def test_success_probabilities_satisfy_transition_equations(spark, folder):
    result = rows(queries.eventual_success_chance(spark, folder))
    probabilities = {(component, code): prob for component, code, _, prob in result}
    attempts, weighted_sums = Counter(), Counter()
    transitions = query_exact_rows(load_sql("reason_transitions"), folder)
    for component, code, next_result, next_code, count, _ in transitions:
        attempts[component, code] += count
        next_prob = (
            probabilities[component, next_code]
            if next_result == "failed"
            else next_result == "passed"
        )
        weighted_sums[component, code] += count * next_prob
    assert [row[2] for row in result] == list(attempts.values())
    assert probabilities == pytest.approx(
        {state: weighted_sums[state] / attempts[state] for state in attempts}
    )


def chances_of(spark, transitions: list[tuple], **solver_options) -> list[tuple]:
    transitions_df = spark.createDataFrame(
        [("fxa", *transition) for transition in transitions],
        "component string, failure_code long, next_result string, next_code long, transitions long",
    )
    return rows(
        compute_success_probabilities(transitions_df, **solver_options).drop(
            "component"
        )
    )


def test_success_probabilities_account_for_multi_step_transitions(spark):
    transitions = [
        (1, "failed", 1, 500),
        (1, "failed", None, 1),
        (1, "passed", None, 99),
    ]
    transitions += [(None, "failed", 1, 1), (None, "failed", 7, 99)]
    transitions += [(7, "failed", 7, 9), (7, "none", None, 1)]
    code_1_prob = 0.99 / (1 - 0.01 * 0.01)
    expected = [
        (None, 100, pytest.approx(code_1_prob / 100)),
        (1, 600, pytest.approx(code_1_prob)),
        (7, 10, 0),
    ]
    assert chances_of(spark, transitions) == expected


def test_solver_converges_quickly_on_nearly_closed_two_state_cycle(spark):
    transitions = [
        (1, "failed", 2, 999),
        (1, "passed", None, 1),
        (2, "failed", 1, 999),
        (2, "none", None, 1),
    ]
    code_1_prob = 0.001 / (1 - 0.999**2)
    probabilities = [prob for *_, prob in chances_of(spark, transitions, max_passes=3)]
    assert probabilities == pytest.approx([code_1_prob, 0.999 * code_1_prob])
    with pytest.raises(NotConverged):
        chances_of(spark, transitions, max_passes=0)


def test_solver_converges_quickly_on_long_markov_chain(spark):
    codes = random.Random(0).sample(range(10**9), 5000)
    transitions = [
        (code, "failed", next_code, 1) for code, next_code in zip(codes, codes[1:])
    ]
    transitions += [(codes[-1], "passed", None, 3), (codes[-1], "none", None, 1)]
    transitions += [(codes[-1], "failed", code, 1) for code in codes[:2500]]
    probabilities = [prob for *_, prob in chances_of(spark, transitions, max_passes=8)]
    assert probabilities == pytest.approx([0.75] * 5000)


def reference_raked_rates(folder: str, iterations: int) -> list[tuple]:
    first_device_sql = """
        SELECT client_id, first(os_version ORDER BY submitted, document_id) AS os,
            first(device_model ORDER BY submitted, document_id) AS device, {}
        WHERE side = 'stable' AND client_id IS NOT NULL GROUP BY client_id"""
    observed, legacy = (
        to_records(
            run_sql(expand_subqueries(first_device_sql.format(fragment)), folder)
        )
        for fragment in (
            "flatten(list(failed)) failed FROM ${migration_rows}",
            "FROM ${legacy_rows}",
        )
    )
    weights = {client["client_id"]: 1.0 for client in observed}
    unmigrated = [client for client in legacy if client["client_id"] not in weights]
    for margin in ["os", "device"] * iterations:
        target = Counter(client[margin] for client in unmigrated)
        current = Counter()
        for client in observed:
            current[client[margin]] += weights[client["client_id"]]
        for client in observed:
            value = client[margin]
            weights[client["client_id"]] *= (
                current[value] and target[value] / current[value]
            )

    rates, total_weight = [], sum(weights.values())
    for name in sorted(COMPONENTS):
        failed_weights = [
            weights[client["client_id"]]
            for client in observed
            if name in client["failed"]
        ]
        observed_rate = len(failed_weights) / len(observed) if observed else None
        projected_rate = sum(failed_weights) / total_weight if total_weight else None
        rates.append(
            pytest.approx((name, len(failed_weights), observed_rate, projected_rate))
        )
    return rates


def test_projected_failure_rates(spark, folder):
    assert rows(
        queries.rollout_failure_projection(spark, folder)
    ) == reference_raked_rates(folder, 20)


def test_cluster_inertia_does_not_exceed_most_common_profiles_baseline(spark, folder):
    profiles_sql = """
        SELECT client_id, string_agg(DISTINCT component, ',' ORDER BY component)
        FROM ${component_rows} WHERE side = 'stable' AND client_id IS NOT NULL AND failed
        GROUP BY client_id"""
    result = rows(queries.failure_profile_clusters(spark, folder))
    assert [row[:2] for row in result] == query_exact_rows(profiles_sql, folder)
    profile_counts = Counter(profile for _, profile, _ in result)
    assignments = {profile: cluster for _, profile, cluster in result}
    assert all(
        assignments[profile] == cluster in range(6) for _, profile, cluster in result
    )

    vectors = {
        p: np.array([name in p.split(",") for name in COMPONENTS], float)
        for p in profile_counts
    }

    def compute_inertia(cluster_by_profile: dict) -> float:
        members = defaultdict(list)
        for profile in profile_counts.elements():
            members[cluster_by_profile[profile]].append(vectors[profile])
        return sum(
            np.var(points, axis=0).sum() * len(points) for points in members.values()
        )

    top_profiles = sorted(
        profile_counts, key=lambda profile: (-profile_counts[profile], profile)
    )[:6]
    baseline = {
        p: min(top_profiles, key=lambda c: np.abs(vectors[p] - vectors[c]).sum())
        for p in profile_counts
    }
    assert compute_inertia(assignments) <= compute_inertia(baseline) + 1e-9


def compute_period_cost(attempts: int, failures: int, total_attempts: int) -> float:
    log_likelihood = sum(
        n * math.log(n / attempts) for n in (failures, attempts - failures) if n
    )
    return -2 * log_likelihood + 5 * math.log(total_attempts + 1)


def compute_min_cost(attempts: list[int], failures: list[int]) -> float:
    cum_attempts, cum_failures = (
        np.cumsum([0, *counts]).tolist() for counts in (attempts, failures)
    )
    min_costs = [0.0]
    for end in range(1, len(cum_attempts)):
        periods = (
            (
                cum_attempts[end] - cum_attempts[i],
                cum_failures[end] - cum_failures[i],
                cum_attempts[-1],
            )
            for i in range(end)
        )
        min_costs.append(
            min(
                cost + compute_period_cost(*period)
                for cost, period in zip(min_costs, periods)
            )
        )
    return min_costs[-1]


def test_change_point_periods_cover_all_hours_at_minimum_cost(spark, folder):
    hourly_counts_sql = """
        SELECT component, date_trunc('hour', submitted), count(*), count(*) FILTER (failed)
        FROM ${component_rows} WHERE side = 'stable' AND attempted GROUP BY ALL"""
    counts = query_exact_rows(hourly_counts_sql, folder)
    result = rows(queries.failure_rate_change_points(spark, folder))
    assert {row[0] for row in result} == {row[0] for row in counts}
    for component in {row[0] for row in counts}:
        _, hours, attempts, failures = zip(
            *(row for row in counts if row[0] == component)
        )
        start, cost = 0, 0.0
        for _, first_hour, last_hour, n_attempts, n_failures, rate in (
            row for row in result if row[0] == component
        ):
            end = hours.index(last_hour) + 1
            assert (first_hour, rate) == (hours[start], n_failures / n_attempts)
            assert (n_attempts, n_failures) == (
                sum(attempts[start:end]),
                sum(failures[start:end]),
            )
            start = end
            cost = cost + compute_period_cost(n_attempts, n_failures, sum(attempts))
        assert start == len(hours)
        assert cost == pytest.approx(compute_min_cost(attempts, failures), rel=1e-9)


@pytest.mark.parametrize("seed", range(20))
def test_pruning_preserves_optimal_segmentation(seed):
    rng = np.random.default_rng(seed)
    rates = np.repeat(rng.choice([0, 0.05, 0.1, 0.5, 1], 8), rng.integers(1, 12, 8))
    attempts = rng.integers(1, 200, len(rates))
    failures = rng.binomial(attempts, rates)
    starts = period_starts(attempts, failures)
    periods = zip(np.add.reduceat(attempts, starts), np.add.reduceat(failures, starts))
    cost = sum(compute_period_cost(*period, attempts.sum()) for period in periods)
    assert cost == pytest.approx(compute_min_cost(attempts, failures), rel=1e-9)


def test_reports_each_injected_fault_once_and_ignores_confounders(spark, make_source):
    """Inject two faults on the same day, alongside a surge of unreliable devices and a retry loop."""
    rng, pings = random.Random(7), []
    for i in range(12_000):
        timestamp = at("01-20") + timedelta(minutes=2 * i)
        in_incident = timestamp >= at("02-03")
        build = rng.choice(["1", "2", "3"] if in_incident else ["1", "2"])
        device = rng.choice(
            ["Weak"] * (3 if in_incident else 1) + ["Plain", "Wide", "Slim"]
        )
        os = rng.choice(["8", "9", None])
        code = rng.choice([1, 3, 4])
        failed = rng.random() < (0.3 if device == "Weak" else 0.05)
        if build == "3" and rng.random() < 0.5:
            failed, code = True, 2
        if in_incident and (device, os) == ("Wide", None) and rng.random() < 0.8:
            failed = True
        ping_fields = dict(
            build=build, device=device, os=os, history=rng.random() < 0.1
        )
        codes = {"fxa": code}
        pings.append(
            make_migration_ping(
                str(i), timestamp, fxa=failed, failure_codes=codes, **ping_fields
            )
        )
    pings += [make_migration_ping("loop", "02-04", device="Slim", history=True)] * 500

    causes_df = queries.failure_root_causes(
        spark, make_source(migration_stable=pings).folder
    )
    assert rows(causes_df, "rank", "cause", "first_date") == [
        (1, "component = fxa, app_build = 3, failure_reason = DAMAGED", day("02-03")),
        (
            2,
            "component = fxa, device_model = Wide, os_version = (not given)",
            day("02-03"),
        ),
    ]


def find_synthetic_causes(spark, make_source, inject_failure) -> list[tuple]:
    """Return root causes for 17 days of synthetic pings, with extra failures from ``inject_failure``."""
    rng, pings = random.Random(3), []
    for i in range(17 * 720):
        timestamp = at("01-20") + timedelta(minutes=2 * i)
        client = dict(build=rng.choice("12"), device=rng.choice("ABCDEFGH"))
        code = (
            rng.choice([1, 3, 4])
            if rng.random() < 0.05
            else inject_failure(rng, timestamp, client)
        )
        pings.append(
            make_migration_ping(
                str(i), timestamp, fxa=bool(code), failure_codes={"fxa": code}, **client
            )
        )
    causes_df = queries.failure_root_causes(
        spark, make_source(migration_stable=pings).folder
    )
    return rows(causes_df, "first_date", "last_date", "cause")


def test_attributes_long_running_regression_to_build(spark, make_source):
    def inject_failure(rng, timestamp, client):
        is_affected = timestamp >= at("01-25 12:00") and client["build"] == "2"
        return rng.choice([1, 3, 4]) if is_affected and rng.random() < 0.5 else None

    expected = [(day("01-25"), day("02-05"), "component = fxa, app_build = 2")]
    assert find_synthetic_causes(spark, make_source, inject_failure) == expected


def test_reports_one_row_per_incident_and_root_cause(spark, make_source):
    def inject_failure(rng, timestamp, client):
        if at("01-23 06:00") <= timestamp < at("01-23 18:00") and rng.random() < 0.7:
            return rng.choice([11, 12])
        if at("01-30 06:00") <= timestamp < at("02-02 18:00"):
            return {"A": 21, "B": 22, "C": 23, "D": 24}.get(client["device"])

    device_causes = (
        f"device_model = {d}, failure_reason = {21 + n}" for n, d in enumerate("ABCD")
    )
    assert find_synthetic_causes(spark, make_source, inject_failure) == [
        *(
            (day("01-23"), day("01-23"), f"component = fxa, failure_reason = {n}")
            for n in (11, 12)
        ),
        *(
            (day("01-30"), day("02-02"), f"component = fxa, {cause}")
            for cause in device_causes
        ),
    ]


def test_root_causes_are_unique_with_bounded_rank_and_excess_failures(spark, folder):
    causes = to_records(queries.failure_root_causes(spark, folder))
    assert len({(cause["cause"], cause["first_hour"]) for cause in causes}) == len(
        causes
    )
    for cause in causes:
        assert cause["rank"] in (1, 2, 3)
        assert 0 < cause["excess_failures"] < cause["failures"] <= cause["attempts"]


def test_pickled_helpers_run_on_executors_without_package_installed(tmp_path):
    executor_script = (
        "import pickle, sys; sys.modules['pingtally'] = None; "
        "print(pickle.load(sys.stdin.buffer)([500, 500], [0, 400]))"
    )
    pickled_func = cloudpickle.dumps(period_starts)
    stdout = subprocess.check_output(
        [sys.executable, "-c", executor_script], input=pickled_func, cwd=tmp_path
    )
    assert stdout.strip() == b"[0, 1]"
