"""The dashboard's reports, ready to run on a folder of input tables.

Each query deploys its report into a scratch folder and returns the published view: the backfill
from ``start``, yesterday's load and today's live data. These are separate runs, so reports that
deduplicate clients do so within each run, not across them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pingtally.dates import HISTORY_START, TODAY
from pingtally.plans import catalog
from pingtally.plans.materialize import ReportTables
from pingtally.sinks.scratch import create_scratch_folder
from pingtally.sources.pings import PingSource


def unified_pings(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Publish all migration pings as the ``unified_pings`` view and return their metadata."""
    PingSource(spark, folder).unified(today).createOrReplaceTempView("unified_pings")
    client_columns = ("client_info.client_id", "client_info.app_build")
    view = spark.table("unified_pings")
    return view.select("date", "document_id", "submission_timestamp", *client_columns)


def attempts_by_minute(
    spark: SparkSession, folder: str, start: date = HISTORY_START, today: date = TODAY
) -> DataFrame:
    """Count clients by first-attempt minute and outcome."""
    return _deploy_report(catalog.ATTEMPTS_BY_MINUTE, spark, folder, start, today)


def attempts_by_minute_build(
    spark: SparkSession, folder: str, start: date = HISTORY_START, today: date = TODAY
) -> DataFrame:
    """Count clients by app build, minute of first attempt on that build, and outcome."""
    return _deploy_report(catalog.ATTEMPTS_BY_MINUTE_BUILD, spark, folder, start, today)


def component_failure_counts(
    spark: SparkSession, folder: str, start: date = HISTORY_START, today: date = TODAY
) -> DataFrame:
    """Count the clients that failed each component, by first-attempt minute."""
    return _deploy_report(catalog.COMPONENT_FAILURE_COUNTS, spark, folder, start, today)


def hourly_client_totals(
    spark: SparkSession, folder: str, start: date = HISTORY_START, today: date = TODAY
) -> DataFrame:
    """Count distinct clients per hour on the new and legacy apps."""
    return _deploy_report(catalog.HOURLY_CLIENT_TOTALS, spark, folder, start, today)


def component_attempts(
    spark: SparkSession, folder: str, start: date = HISTORY_START, today: date = TODAY
) -> DataFrame:
    """Count attempts, retries, failures and successes per minute, component and version."""
    return _deploy_report(catalog.COMPONENT_ATTEMPTS, spark, folder, start, today)


def component_failure_reasons(
    spark: SparkSession, folder: str, start: date = HISTORY_START, today: date = TODAY
) -> DataFrame:
    """Count labelled failure reasons per minute, component and version."""
    return _deploy_report(
        catalog.COMPONENT_FAILURE_REASONS, spark, folder, start, today
    )


def component_success_reasons(
    spark: SparkSession, folder: str, start: date = HISTORY_START, today: date = TODAY
) -> DataFrame:
    """Count labelled success reasons per minute, component and version."""
    return _deploy_report(
        catalog.COMPONENT_SUCCESS_REASONS, spark, folder, start, today
    )


def component_duration_histogram(
    spark: SparkSession, folder: str, start: date = HISTORY_START, today: date = TODAY
) -> DataFrame:
    """Build a histogram of each component's duration per minute and version."""
    return _deploy_report(
        catalog.COMPONENT_DURATION_HISTOGRAM, spark, folder, start, today
    )


def total_duration_histogram(
    spark: SparkSession, folder: str, start: date = HISTORY_START, today: date = TODAY
) -> DataFrame:
    """Build a daily histogram of total migration time per client."""
    return _deploy_report(catalog.TOTAL_DURATION_HISTOGRAM, spark, folder, start, today)


def _deploy_report(
    report: catalog.Report, spark: SparkSession, folder: str, start: date, today: date
) -> DataFrame:
    tables = ReportTables(
        report, PingSource(spark, folder), create_scratch_folder(spark)
    )
    tables.deploy(start, today)
    return tables.publish().drop("side")
