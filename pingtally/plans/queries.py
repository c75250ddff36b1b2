"""Entry points for running the maintenance jobs on a folder of input tables.

Each job builds its tables in a scratch folder and reads the results back. To persist tables between
runs, use ``ReportTables`` or the command line with an output folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtally.concurrency import run_concurrently
from pingtally.dates import DAY, HISTORY_START, TODAY, DateRange, midnight
from pingtally.plans import catalog
from pingtally.plans.catalog import Report
from pingtally.plans.closing import run_nightly_close
from pingtally.plans.deployment import (
    Selection,
    deploy,
    deploy_selection,
    summarize_deployment,
    build_component_selection,
)
from pingtally.plans.materialize import ReportTables
from pingtally.plans.measures import compute_view_totals
from pingtally.plans.restatement import RESTATEMENT_JOB, restate
from pingtally.reports.clients import hourly_client_totals
from pingtally.reports.grain import Grain
from pingtally.sinks.scratch import checkpointed, create_scratch_folder
from pingtally.sources.pings import STABLE, PingSource
from pingtally.sources.schemas import COMPONENTS

# Default schedules, as offsets from the start of today. Daily loads: yesterday's run, today's run
# and one retry. Live refreshes: yesterday's last refresh followed by today's last two.
LOAD_OFFSETS = (-DAY, timedelta(0), timedelta(0))
REFRESH_OFFSETS = (
    timedelta(minutes=-15),
    DAY - timedelta(minutes=30),
    DAY - timedelta(minutes=15),
)

# Infrequent scheduler ticks: just before a load is due, a day later, and late that night.
SCHEDULER_TICK_OFFSETS = (
    timedelta(days=-1, hours=5, minutes=15),
    timedelta(hours=5, minutes=30),
    timedelta(hours=23, minutes=45),
)

# Result sets that an update rebuilds by default: one component, all components, and a report
# without components.
REBUILD_SELECTION = {
    "component_attempts": ["settings"],
    "component_failure_reasons": None,
    "attempts_by_minute": None,
}

# Variant of the hourly report whose stable and live tables each read only their own side's pings.
_ONE_SIDED_TOTALS = replace(
    catalog.HOURLY_CLIENT_TOTALS,
    name="hourly_client_history",
    compute=lambda run: hourly_client_totals(run.activity()),
)


def deploy_all_reports(
    spark: SparkSession, folder: str, start: date = HISTORY_START, today: date = TODAY
) -> DataFrame:
    """Deploy every report and return the row count and date range per result set and side."""
    return summarize_deployment(
        deploy(PingSource(spark, folder), create_scratch_folder(spark), start, today)
    )


def deploy_named_report(
    spark: SparkSession,
    folder: str,
    report: str = "component_attempts",
    component: str | None = "settings",
    start: date = HISTORY_START,
    today: date = TODAY,
) -> DataFrame:
    """Deploy a single report, or one of its components, and return its view."""
    source = PingSource(spark, folder)
    (deployed,) = deploy(
        source, create_scratch_folder(spark), start, today, report, component
    )
    return deployed.view.drop("side")


def update_deployment(
    spark: SparkSession,
    folder: str,
    new_components: Sequence[str] = ("pinned_sites",),
    rebuilt: Selection = REBUILD_SELECTION,
    components: Sequence[str] = COMPONENTS,
    age: timedelta = 3 * DAY,
    start: date = HISTORY_START,
    today: date = TODAY,
) -> DataFrame:
    """Deploy as of ``today - age``, add components, rebuild a selection, and return view totals.

    All other result sets are left unchanged and keep the original deployment date as their live
    date.
    """
    source = PingSource(spark, folder)
    output = create_scratch_folder(spark)
    existing_components = [
        component for component in components if component not in new_components
    ]
    initial_selection = dict.fromkeys(catalog.REPORTS) | build_component_selection(
        existing_components
    )
    deploy_selection(source, output, start, today - age, initial_selection)

    update_selection = build_component_selection(new_components)
    for name, selected_components in rebuilt.items():
        if name in update_selection:
            selected_components = sorted(
                {*update_selection[name], *(selected_components or components)}
            )
        update_selection[name] = selected_components
    deploy_selection(source, output, start, today, update_selection)
    return compute_view_totals(spark)


def run_report_schedule(
    spark: SparkSession,
    folder: str,
    wakings: Sequence[timedelta] = SCHEDULER_TICK_OFFSETS,
    age: timedelta = 2 * DAY,
    start: date = HISTORY_START,
    today: date = TODAY,
) -> DataFrame:
    """Deploy as of ``today - age``, then run due jobs and snapshot view totals at each tick."""
    source = PingSource(spark, folder)
    output = create_scratch_folder(spark)
    deploy(source, output, start, today - age)
    snapshots = []
    for run_time in (midnight(today) + offset for offset in wakings):
        reports = [
            ReportTables(report, source, output) for report in catalog.REPORTS.values()
        ]
        run_concurrently(
            spark, *(partial(tables.run_due_jobs, run_time) for tables in reports)
        )
        totals_df = checkpointed(compute_view_totals(spark))
        snapshots.append(totals_df.select(F.lit(run_time).alias("read_at"), "*"))
    return reduce(DataFrame.unionByName, snapshots)


def nightly_close(
    spark: SparkSession, folder: str, start: date = HISTORY_START, today: date = TODAY
) -> DataFrame:
    """Run the nightly close on a full deployment and compare stable totals before and after."""
    source = PingSource(spark, folder)
    output = create_scratch_folder(spark)

    def compute_stable_totals(suffix: str) -> DataFrame:
        totals_df = compute_view_totals(spark).filter(F.col("side") == STABLE)
        return totals_df.withColumnsRenamed(
            {"row_count": f"rows_{suffix}", "total": f"total_{suffix}"}
        )

    deploy(source, output, start, today)
    before_df = checkpointed(compute_stable_totals("before"))
    run_nightly_close(source, output, today)
    metric_columns = ("rows_before", "rows_after", "total_before", "total_after")
    return (
        before_df.unionByName(compute_stable_totals("after"), allowMissingColumns=True)
        .groupBy("report", "component", "date", "measure")
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_columns)
        )
    )


def backfill_stable(
    spark: SparkSession,
    folder: str,
    report: Report = catalog.ATTEMPTS_BY_MINUTE,
    start: date = HISTORY_START,
    today: date = TODAY,
) -> DataFrame:
    """Backfill a report's history in one job, with the same result as loading it day by day."""
    tables = _create_scratch_tables(report, spark, folder)
    tables.backfill(start, today, Grain.DAY)
    return tables.stable.read()


def load_day(
    spark: SparkSession,
    folder: str,
    report: Report = catalog.TOTAL_DURATION_HISTOGRAM,
    today: date = TODAY,
    schedule: Sequence[timedelta] = LOAD_OFFSETS,
) -> DataFrame:
    """Run a report's daily load on each scheduled day and return its stable table."""
    tables = _create_scratch_tables(report, spark, folder)
    for offset in schedule:
        tables.load_day(today + offset)
    return tables.stable.read()


def refresh_live(
    spark: SparkSession,
    folder: str,
    report: Report = catalog.ATTEMPTS_BY_MINUTE_BUILD,
    today: date = TODAY,
    schedule: Sequence[timedelta] = REFRESH_OFFSETS,
) -> DataFrame:
    """Run a report's live refresh at each scheduled time and return its live table."""
    tables = _create_scratch_tables(report, spark, folder)
    for offset in schedule:
        tables.refresh_live_at(midnight(today) + offset)
    return tables.live.read()


def report_history(
    spark: SparkSession, folder: str, start: date = HISTORY_START, today: date = TODAY
) -> DataFrame:
    """Return hourly client history before yesterday's load, serving that date from live data."""
    tables = _create_scratch_tables(_ONE_SIDED_TOTALS, spark, folder)
    run_concurrently(
        spark,
        lambda: tables.backfill(start, today),
        lambda: tables.refresh_live(today, since=today - DAY),
    )
    count_columns = ("migrated_client_count", "unmigrated_client_count", "client_count")
    return tables.publish().select("date", "hour", "side", *count_columns)


def restate_late_days(
    spark: SparkSession,
    folder: str,
    report: Report = catalog.COMPONENT_FAILURE_REASONS,
    start: date = HISTORY_START,
    today: date = TODAY,
) -> DataFrame:
    """Load a report through yesterday, restate it for late pings, and flag the restated dates."""
    tables = _create_scratch_tables(report, spark, folder)
    tables.catch_up(start, today)
    restate([tables], DateRange(start, today - DAY))
    is_restated = F.col("date").isin(tables.stable.loaded_by(RESTATEMENT_JOB))
    return tables.stable.read().withColumn("restated", is_restated)


def _create_scratch_tables(
    report: Report, spark: SparkSession, folder: str
) -> ReportTables:
    return ReportTables(report, PingSource(spark, folder), create_scratch_folder(spark))
