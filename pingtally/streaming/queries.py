"""Entry points that run the streaming jobs on a folder of input tables.

Each starts its stream in a scratch folder, processes available input, and returns the job's table.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtally.concurrency import run_concurrently
from pingtally.dates import HISTORY_START, TODAY
from pingtally.functions.time import submission_hour
from pingtally.plans.catalog import REPORTS
from pingtally.plans.materialize import ReportTables
from pingtally.plans.measures import unpivot_measures
from pingtally.sinks.scratch import create_scratch_folder
from pingtally.sources.pings import PingSource
from pingtally.streaming.alerts import FailureAlerts
from pingtally.streaming.bursts import RetryBursts
from pingtally.streaming.client_status import ClientStatus
from pingtally.streaming.jobs import StreamJob
from pingtally.streaming.landing import PingDeduplication, UploadIngestion
from pingtally.streaming.launches import FirstLaunches
from pingtally.streaming.live_reports import LiveReports
from pingtally.streaming.reports import (
    ComponentAttempts,
    HourlyClients,
    LiveAttempts,
    MinuteCounts,
)

STREAMS: dict[str, type[StreamJob]] = {
    "live_attempts": LiveAttempts,
    "minute_counts": MinuteCounts,
    "hourly_clients": HourlyClients,
    "component_attempts": ComponentAttempts,
    "client_status": ClientStatus,
    "ping_dedup": PingDeduplication,
    "uploads": UploadIngestion,
    "failure_alerts": FailureAlerts,
    "first_launches": FirstLaunches,
    "retry_bursts": RetryBursts,
}


def live_refresh_stream(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return today's attempts by minute, refreshed from the migration ping stream."""
    return _drain_and_read(LiveAttempts, spark, folder, today=today)


def keep_live_reports(
    spark: SparkSession, folder: str, start: date = HISTORY_START, today: date = TODAY
) -> DataFrame:
    """Populate the live tables of all nine reports from one stream and return their measures."""
    source = PingSource(spark, folder)
    output_dir = create_scratch_folder(spark)
    report_tables = [
        ReportTables(report, source, output_dir) for report in REPORTS.values()
    ]

    def build_history(tables: ReportTables) -> None:
        tables.backfill(start, today)
        tables.load_day(today)

    run_concurrently(
        spark, *(partial(build_history, tables) for tables in report_tables)
    )
    LiveReports(
        source, f"{output_dir}/streams/live_reports", report_tables, today
    ).drain()
    live_dfs = {tables.report.name: tables.live.read() for tables in report_tables}
    return unpivot_measures(live_dfs).drop("date", "side")


def minute_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Count failure and success reasons and duration buckets per minute, component and version."""
    return _drain_and_read(MinuteCounts, spark, folder)


def hourly_clients_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct clients per hour and app by streaming the three live tables."""
    return _drain_and_read(HourlyClients, spark, folder)


def component_attempts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Count attempts per minute and component; all but a client's first of the day are retries."""
    return _drain_and_read(ComponentAttempts, spark, folder)


def client_status_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the currently failing and recovered components for each client."""
    return _drain_and_read(ClientStatus, spark, folder)


def ping_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest live pings, deduplicate them by document and day, and return the retained rows."""
    deduped_df = _drain_and_read(PingDeduplication, spark, folder)
    return deduped_df.select(
        "date", "document_id", "submission_timestamp", "client_info.client_id"
    )


def ingest_uploads_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest or quarantine each raw upload in the stream, and count them by hour and status."""
    uploads_df = _drain_and_read(UploadIngestion, spark, folder)
    return uploads_df.groupBy(submission_hour(), "status").agg(
        F.count("*").alias("uploads")
    )


def failure_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return attempts, failures and alert status per component over a one-hour sliding window."""
    return _drain_and_read(FailureAlerts, spark, folder)


def first_launch_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Join each migration ping to the new app's launch within the following hour, if any."""
    return _drain_and_read(FirstLaunches, spark, folder)


def retry_bursts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return bursts of migration pings per client, to identify clients stuck in a retry loop."""
    return _drain_and_read(RetryBursts, spark, folder)


def _drain_and_read(
    job: type[StreamJob], spark: SparkSession, folder: str, **settings
) -> DataFrame:
    return (
        job(PingSource(spark, folder), create_scratch_folder(spark), **settings)
        .drain()
        .read()
    )
