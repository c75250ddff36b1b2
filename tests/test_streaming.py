"""Streaming results match batch results regardless of input order, batching and restarts."""

import random
from collections import Counter

import pytest

from pingtally.dates import TODAY
from pingtally.plain_sql import load_sql
from pingtally.plans import catalog
from pingtally.plans.materialize import ReportTables
from pingtally.sinks.tables import DatedTable
from pingtally.sources.pings import PingSource
from pingtally.streaming import queries, reports
from pingtally.streaming.alerts import FailureAlerts
from pingtally.streaming.bursts import RetryBursts
from pingtally.streaming.landing import PingDeduplication, UploadIngestion
from pingtally.streaming.launches import FirstLaunches
from pingtally.streaming.live_reports import LiveReports
from pingtally.streaming.reports import LiveAttempts
from tests.support.ahead import submit_for_selected_tests
from tests.support.awkward import generate_edge_case_tables
from tests.support.failures import stopping
from tests.support.results import assert_same, to_records, rows, run_sql
from tests.support.tables import (
    add_file,
    at,
    make_baseline_ping,
    make_core_ping,
    get_data_file_mtimes,
    day,
    make_migration_ping,
    write_tables,
)
from tests.support.uploads import classify_upload

STREAMED_TABLES = ("migration_live", "baseline_live", "core_live", "migration_uploads")


def run_with_fault_injection(spark, make_job, tmp_path):
    """Run a job on three chunks of shuffled input, restarting for each and failing on the second.

    The failure occurs after the batch is written but before Spark commits it, forcing a replay.
    """
    source = PingSource(spark, write_tables(tmp_path / "input"))
    tables = generate_edge_case_tables(seed=2)
    for name in STREAMED_TABLES:
        random.Random(0).shuffle(tables[name])
    for chunk_index in range(3):
        for name in STREAMED_TABLES:
            add_file(source.folder, name, tables[name][chunk_index::3])
        job = make_job(source, str(tmp_path / "job"))
        if chunk_index == 1:
            with stopping(job, "store", after=True):
                job.drain()
        else:
            job.drain()
    return job, source.folder


@pytest.fixture(scope="module")
def bad_runs(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    return submit_for_selected_tests(
        request,
        lambda name, make_job: run_with_fault_injection(spark, make_job, root / name),
    )


def test_deduplication_keeps_one_source_row_per_document_and_date(spark, tmp_path):
    job, folder = run_with_fault_injection(spark, PingDeduplication, tmp_path)
    expected = run_sql(load_sql("earliest_live_documents"), folder)
    assert rows(job.read().select("date", "document_id")) == rows(
        expected, "date", "document_id"
    )
    source_records = set(map(repr, to_records(job.source.table("migration_live"))))
    assert (
        set(map(repr, to_records(job.read().drop("date", "batch")))) <= source_records
    )


def test_deduplication_keeps_earliest_row_within_batch(spark, folder):
    expected = run_sql(load_sql("earliest_live_documents"), folder)
    assert_same(queries.ping_dedup_stream(spark, folder), expected)


def test_uploads_are_ingested_exactly_once_with_correct_status(spark, tmp_path):
    job, folder = run_with_fault_injection(spark, UploadIngestion, tmp_path)
    uploads = to_records(run_sql("SELECT * FROM migration_uploads", folder))
    expected = sorted(
        (upload["upload_id"], classify_upload(upload)) for upload in uploads
    )
    assert rows(job.read().select("upload_id", "status")) == expected


def test_streamed_uploads_are_counted_by_hour_and_status(spark, folder):
    select_with_hour = "SELECT *, date_trunc('hour', make_timestamp(epoch_us(submission_timestamp))) AS hour"
    uploads = to_records(run_sql(f"{select_with_hour} FROM migration_uploads", folder))
    expected = Counter((upload["hour"], classify_upload(upload)) for upload in uploads)
    actual = rows(queries.ingest_uploads_stream(spark, folder))
    assert actual == sorted((*key, count) for key, count in expected.items())


def test_late_ping_merges_bursts_across_midnight_after_restart(make_source, output):
    times = ["02-01 12:00", "02-08 23:30", "02-09 00:30"]
    source = make_source(
        migration_live=[make_migration_ping("a", time) for time in times]
    )
    assert RetryBursts(source, output).drain().read().count() == 3
    unaffected_mtimes = get_data_file_mtimes(f"{output}/bursts/date=2020-02-01")

    add_file(
        source.folder,
        "migration_live",
        [make_migration_ping("a", "02-09 00:00", fxa=True)],
    )
    with stopping(DatedTable, "replace_dates"):
        RetryBursts(source, output).drain()
    assert rows(RetryBursts(source, output).drain().read()) == [
        ("a", at("02-01 12:00"), at("02-01 12:00"), 1, 0),
        ("a", at("02-08 23:30"), at("02-09 00:30"), 3, 1),
    ]
    assert get_data_file_mtimes(f"{output}/bursts/date=2020-02-01") == unaffected_mtimes


def test_late_ping_does_not_rewrite_later_burst_partitions(make_source, output):
    source = make_source(
        migration_live=[
            make_migration_ping("a", f"02-0{n} 12:00") for n in range(1, 10)
        ]
    )
    job = RetryBursts(source, output).drain()
    mtimes_before = get_data_file_mtimes(f"{output}/bursts")
    add_file(
        source.folder,
        "migration_live",
        [make_migration_ping(c, "02-01 12:10") for c in "ab"],
    )
    assert job.drain().read().count() == 10
    changed_files = (
        get_data_file_mtimes(f"{output}/bursts").items() ^ mtimes_before.items()
    )
    assert {path.parent.name for path, _ in changed_files} == {"date=2020-02-01"}


def test_launch_matches_only_same_client_migrations_within_one_hour(
    make_source, output
):
    pings = [
        make_migration_ping("a", "02-08 10:30"),
        make_migration_ping("a", "02-08 15:00"),
        make_migration_ping("b", "02-08 10:30"),
    ]
    source = make_source(
        migration_live=pings, baseline_live=[make_baseline_ping("a", "02-08 11:20")]
    )
    job = FirstLaunches(source, output).drain()
    mtimes_before = get_data_file_mtimes(f"{output}/matches")
    add_file(source.folder, "baseline_live", [make_baseline_ping("a", "02-08 11:10")])
    assert rows(job.drain().read(), "launched_at") == [
        (None,),
        (None,),
        (at("02-08 11:10"),),
    ]
    assert job.matches.read().filter("batch = '1'").count() == 1
    assert mtimes_before.items() < get_data_file_mtimes(f"{output}/matches").items()


def test_late_launch_after_midnight_matches_previous_day_migration(make_source, output):
    source = make_source(
        migration_live=[make_migration_ping(c, "02-08 23:30") for c in "ab"]
    )
    job = FirstLaunches(source, output).drain()
    baseline_pings = [
        make_baseline_ping("a", "02-09 00:30"),
        make_baseline_ping("b", "02-09 00:30:00.000001"),
    ]
    add_file(source.folder, "baseline_live", baseline_pings)
    launches = rows(job.drain().read(), "client_id", "launched_at")
    assert launches == [("a", at("02-09 00:30")), ("b", None)]


def test_late_success_retracts_alerts(make_source, output):
    failed_ping, successful_ping = (
        make_migration_ping("a", "02-09 10:00", fxa=flag) for flag in (True, False)
    )
    source = make_source(migration_live=[failed_ping] * 5 + [successful_ping] * 15)
    job = FailureAlerts(source, output).drain()
    window_starts = [
        at(f"02-09 {time}") for time in ("09:15", "09:30", "09:45", "10:00")
    ]
    assert rows(job.alerts.read()) == [
        (start, "fxa", 20, 5, True) for start in window_starts
    ]
    assert job.read().select("_metadata.file_name").distinct().count() == 1
    add_file(source.folder, "migration_live", [successful_ping])
    assert rows(job.drain().alerts.read()) == []


def test_live_attempts_roll_over_at_midnight(make_source, output, monkeypatch):
    source = make_source(
        migration_live=[
            make_migration_ping("a", "02-08 23:59"),
            make_migration_ping("a", "02-09"),
        ]
    )
    job = LiveAttempts(source, output)
    monkeypatch.setattr(reports, "current_date", lambda: day("02-08"))
    assert rows(job.drain().read(), "minute", "attempts") == [(at("02-08 23:59"), 1)]
    monkeypatch.setattr(reports, "current_date", lambda: TODAY)
    add_file(source.folder, "migration_live", [make_migration_ping("b", "02-09")])
    assert rows(job.drain().read(), "minute", "attempts") == [(at("02-09"), 2)]


def test_files_per_batch_splits_backlog_into_micro_batches(spark, make_source, output):
    folder = make_source(
        migration_live=[make_migration_ping("a", "02-09", document="same")]
    ).folder
    add_file(
        folder,
        "migration_live",
        [make_migration_ping(c, "02-09", document=c) for c in ("same", "new")],
    )
    job = PingDeduplication(PingSource(spark, folder, files_per_batch=1), output)
    query = job.start(every="1 second")
    query.processAllAvailable()
    query.stop()
    assert {progress.batchId for progress in query.recentProgress} >= {0, 1}
    assert rows(job.read().select("document_id")) == [("new",), ("same",)]


def test_any_ping_type_refreshes_deployed_live_tables(spark, make_source, output):
    source = make_source(migration_live=[make_migration_ping("a", "02-09 10:00")])
    selected_reports = (catalog.ATTEMPTS_BY_MINUTE, catalog.HOURLY_CLIENT_TOTALS)
    tables = [ReportTables(report, source, output) for report in selected_reports]
    job = LiveReports(source, f"{output}/stream", tables, TODAY).drain()
    add_file(source.folder, "core_live", [make_core_ping("b", "02-09 10:30")])
    job.drain()
    assert rows(spark.table("attempts_by_minute"), "attempts") == [(1,)]
    assert rows(spark.table("hourly_client_totals"), "client_count") == [(2,)]
