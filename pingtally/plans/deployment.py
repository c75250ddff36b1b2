"""Deploy all reports, or a selection of reports and components."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtally.concurrency import run_concurrently
from pingtally.plans.catalog import REPORTS, Report, select_reports
from pingtally.plans.materialize import ReportTables
from pingtally.reports.grain import Grain
from pingtally.sources.pings import LIVE, STABLE, PingSource

# Maps each report name to the components to deploy, or to None for the whole report.
Selection = Mapping[str, Sequence[str] | None]


@dataclass(frozen=True)
class DeployedReport:
    """A report's published ``view``, filtered to the ``parts`` that were just deployed."""

    report: Report
    parts: Sequence[str]
    view: DataFrame


def deploy(
    source: PingSource,
    output: str,
    start: date,
    today: date,
    report_name: str | None = None,
    component: str | None = None,
    grain: Grain = Grain.RANGE,
) -> list[DeployedReport]:
    """Run ``deploy_selection`` for all reports, one report, or one component of a report."""
    components = [component] if component else None
    selection = {
        report.name: components for report in select_reports(report_name, component)
    }
    return deploy_selection(source, output, start, today, selection, grain)


def deploy_selection(
    source: PingSource,
    output: str,
    start: date,
    today: date,
    selection: Selection,
    grain: Grain = Grain.RANGE,
) -> list[DeployedReport]:
    """Rebuild the stable rows, live rows and views of only the selected result sets.

    The selection is validated first, so an unknown name fails before anything is built.
    """
    for name, components in selection.items():
        for component in components or [None]:
            select_reports(name, component)

    def deploy_report(name: str, components: Sequence[str] | None) -> DeployedReport:
        tables = ReportTables(REPORTS[name], source, output)
        tables.deploy(start, today, grain, components)
        full_view = tables.publish()
        selected_views = [
            tables.publish(component) for component in components or ()
        ] or [full_view]
        parts = components or tables.report.parts
        return DeployedReport(
            tables.report, parts, reduce(DataFrame.unionByName, selected_views)
        )

    targets = [
        (name, parts) for name, parts in selection.items() if parts is None or parts
    ]
    return run_concurrently(
        source.spark, *(partial(deploy_report, *target) for target in targets)
    )


def build_component_selection(components: Sequence[str]) -> dict[str, Sequence[str]]:
    """Build a selection of the given components for every per-component report."""
    return {
        name: components for name, report in REPORTS.items() if report.per_component
    }


def summarize_deployment(deployed: list[DeployedReport]) -> DataFrame:
    """Return the row count and date range per result set and side, including empty ones."""
    served_dates_df = reduce(DataFrame.unionByName, map(_get_served_dates, deployed))
    return served_dates_df.groupBy("report", "component", "side").agg(
        F.count("date").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def _get_served_dates(deployed: DeployedReport) -> DataFrame:
    """Return each view row's date, plus a null-date placeholder per result set and side."""
    expected_df = deployed.view.sparkSession.range(0, 1, 1, 1)
    expected_df = expected_df.select(F.explode(F.lit([STABLE, LIVE])).alias("side"))
    if deployed.report.per_component:
        expected_df = expected_df.withColumn(
            "component", F.explode(F.lit(list(deployed.parts)))
        )
    component_col = (
        F.col("component")
        if deployed.report.per_component
        else F.lit(None).cast("string")
    )
    return deployed.view.unionByName(expected_df, allowMissingColumns=True).select(
        F.lit(deployed.report.name).alias("report"),
        component_col.alias("component"),
        "side",
        "date",
    )
