"""Test the nine reports on small inputs with hand-computed expected results."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame

from pingtally.dates import TODAY, DateRange
from pingtally.plans.catalog import HOURLY_CLIENT_TOTALS, REPORTS, RunContext
from pingtally.reports import attempts, components, durations
from pingtally.reports.grain import Grain
from pingtally.sources.pings import LIVE, STABLE, PingSource
from pingtally.sources.schemas import COMPONENTS
from tests.support.results import assert_same, to_records, rows
from tests.support.tables import (
    at,
    make_baseline_ping,
    make_core_ping,
    day,
    make_migration_ping,
)

OUTCOME_COLUMNS = ("attempts", "successes", "partial_successes", "failures")


@pytest.fixture
def pings(make_source):
    return lambda *records: make_source(migration_stable=list(records)).pings(
        "migration"
    )


def test_counts_client_once_at_first_minute_with_failures_from_all_pings(pings):
    pings_df = pings(
        make_migration_ping("says nothing", "02-01 10:00:59"),
        make_migration_ping("recovers", "02-01 10:00", logins=True),
        make_migration_ping("recovers", "02-02 08:00", logins=False),
        make_migration_ping(
            "fails in turns", "02-01 10:01", **dict.fromkeys(COMPONENTS[:4], True)
        ),
        make_migration_ping(
            "fails in turns", "02-03 09:00", **dict.fromkeys(COMPONENTS[4:], True)
        ),
        make_migration_ping(None, "02-01 10:01", history=False),
        make_migration_ping(None, "02-01 12:00", history=True),
    )
    assert rows(attempts.attempts_by_minute(pings_df), "minute", *OUTCOME_COLUMNS) == [
        (at("02-01 10:00"), 2, 1, 1, 0),
        (at("02-01 10:01"), 2, 0, 1, 1),
    ]


def test_counts_client_once_per_build(pings):
    pings_df = pings(
        make_migration_ping("a", "02-01 10:00", build="1", fxa=True),
        make_migration_ping("a", "02-01 10:05", build="1"),
        make_migration_ping("a", "02-01 10:05", build=None),
    )
    assert rows(
        attempts.attempts_by_minute_build(pings_df),
        "minute",
        "app_build",
        *OUTCOME_COLUMNS,
    ) == [
        (at("02-01 10:00"), "1", 1, 0, 1, 0),
        (at("02-01 10:05"), None, 1, 1, 0, 0),
    ]


def test_failure_counts_use_distinct_clients_and_keep_minutes_without_failures(pings):
    pings_df = pings(
        make_migration_ping("a", "02-01 10:00", telemetry_identifiers=True),
        make_migration_ping(
            "a", "02-01 11:00", telemetry_identifiers=True, search=True
        ),
        make_migration_ping("b", "02-01 12:00", search=False),
    )
    failure_row, success_row = to_records(
        attempts.component_failure_counts(pings_df).orderBy("minute")
    )
    columns = attempts.FAILED_COUNT_COLUMNS.values()
    expected = {"telemetry_ids_failed_count": 1, "search_failed_count": 1}
    assert {
        name: failure_row[name] for name in columns if failure_row[name]
    } == expected
    assert {success_row[name] for name in columns} == {0}


def test_component_attempts_count_only_qualifying_pings(pings):
    pings_df = pings(
        make_migration_ping("a", "02-01", history=True),
        make_migration_ping(
            "b", "02-01", versions=[("history", "2"), ("logins", None)]
        ),
        make_migration_ping(
            "c",
            "02-01",
            success_codes={"settings": 1, "fxa": 1},
            failure_codes={"fxa": 1},
        ),
        make_migration_ping(
            "d", "02-01", versions=[("__other__", "7")], durations={"gecko": 5}
        ),
    )
    report_df = components.component_attempts(pings_df)
    assert rows(
        report_df, "component", "version", "attempts", "failures", "successes"
    ) == [
        ("addons", "1", 1, 0, 1),
        ("history", "1", 1, 1, 0),
        ("history", "2", 1, 0, 1),
        ("settings", "1", 1, 0, 1),
    ]


def test_attempts_after_first_are_retries_with_document_id_tiebreaker(pings):
    first = make_migration_ping(
        "a", "02-01 10:00", document="1", versions=[("fxa", "3")]
    )
    tied = make_migration_ping(
        "a", "02-01 10:00", document="2", versions=[("fxa", "2")]
    )
    pings_df = pings(
        tied, first, first, make_migration_ping("a", "02-01 09:00", history=False)
    )
    report_df = components.component_attempts(pings_df, components=["fxa"])
    assert rows(report_df, "version", "attempts", "retries") == [
        ("2", 1, 1),
        ("3", 2, 1),
    ]


def test_reasons_are_labelled_by_kind_and_fall_back_to_raw_code(make_source):
    codes = [{"fxa": code} for code in (1, 1, 2, 0, -1)]
    records = [
        make_migration_ping(None, "02-01", failure_codes=c, success_codes=c)
        for c in codes
    ]
    source = make_source(migration_stable=records)
    for kind, label_1, label_2 in (
        ("failure", "LOCKED", "DAMAGED"),
        ("success", "COPIED", "2"),
    ):
        report_df = components.component_reasons(
            source.pings("migration"), source.reasons, kind
        )
        expected = {
            (None, label_1, 2),
            (None, label_2, 1),
            (None, "0", 1),
            (None, "-1", 1),
        }
        assert set(rows(report_df, "version", f"{kind}_reason", "count")) == expected


def test_component_duration_histogram_floors_to_bucket_and_keeps_negatives(pings):
    pings_df = pings(
        *(
            make_migration_ping("a", "02-01", durations={"fxa": d})
            for d in (None, -1, 0, 4, 5)
        )
    )
    histogram_df = durations.component_duration_histogram(pings_df)
    assert rows(histogram_df, "bucket", "count") == [(-5, 1), (0, 2), (5, 1)]


def test_total_duration_is_summed_per_client_and_attributed_to_first_date(pings):
    pings_df = pings(
        make_migration_ping("a", "02-01"),
        make_migration_ping("a", "02-02", durations={"fxa": 60, "search": 45}),
        make_migration_ping("a", "02-03", durations={"fxa": -5}),
        make_migration_ping("zero", "02-01", durations={"fxa": 2**62, "logins": 2**62}),
        make_migration_ping("zero", "02-01", durations={"fxa": -(2**63)}),
        make_migration_ping("short", "02-02", durations={"fxa": 1}),
    )
    histogram_df = durations.total_duration_histogram(pings_df)
    assert rows(histogram_df) == [(day("02-01"), 100, 1), (day("02-02"), 0, 1)]


def test_todays_client_totals_combine_stable_and_live_only_for_new_app(make_source):
    source = make_source(
        migration_live=[
            make_migration_ping("both", "02-09 10:00"),
            make_migration_ping(None, "02-09 12:00"),
        ],
        baseline_live=[make_baseline_ping("both", "02-09 10:59")],
        baseline_stable=[
            make_baseline_ping("both", "02-09 10:59"),
            make_baseline_ping("stable", "02-09 10:00"),
        ],
        core_live=[
            make_core_ping("both", "02-09 10:30"),
            make_core_ping("old", "02-09 11:00"),
        ],
        core_stable=[make_core_ping("stable", "02-09 10:00")],
    )
    totals_df = HOURLY_CLIENT_TOTALS.compute(
        RunContext(source, LIVE, [DateRange.day(TODAY)])
    )
    assert rows(totals_df.drop("date")) == [
        (at("02-09 10:00"), 2, 1, 3),
        (at("02-09 11:00"), 0, 1, 1),
        (at("02-09 12:00"), 0, 0, 0),
    ]


@pytest.mark.parametrize("name", REPORTS)
def test_date_range_at_day_grain_equals_union_of_daily_runs(spark, awkward, name):
    source = PingSource(spark, awkward)
    date_range = DateRange(day("02-07"), day("02-09"))
    compute = REPORTS[name].compute
    daily_dfs = (
        compute(RunContext(source, STABLE, [DateRange.day(date)]))
        for date in date_range.dates()
    )
    range_df = compute(RunContext(source, STABLE, [date_range], grain=Grain.DAY))
    assert_same(range_df, reduce(DataFrame.unionByName, daily_dfs))
